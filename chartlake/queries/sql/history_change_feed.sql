SELECT * FROM (
    SELECT effective_from AS changed_at, 'insert' AS change, resource_id, effective_from, version_hash
        FROM stored_versions
    UNION ALL SELECT effective_to, 'expire', resource_id, effective_from, version_hash FROM stored_versions
)
WHERE changed_at > '2024-07-01 00:30:00'
