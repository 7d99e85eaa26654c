SELECT resource_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
    count(*) FILTER (effective_to < next_from) AS gap_count,
    count(*) FILTER (coalesce(effective_to, 'infinity') > next_from) AS overlap_count,
    count(*) FILTER (is_current = (effective_to IS NOT NULL)) AS flag_errors,
    count(*) FILTER (version_hash <> @joined_hash(flat)) AS hash_errors,
    current_count = 1 AND gap_count + overlap_count + flag_errors + hash_errors = 0 AS is_sound
FROM (
    SELECT *, lead(effective_from) OVER (PARTITION BY resource_id ORDER BY effective_from, version_hash) AS next_from
    FROM stored_versions
)
GROUP BY resource_id
