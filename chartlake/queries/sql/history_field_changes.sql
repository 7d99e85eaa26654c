WITH versions AS (
    SELECT resource_id, effective_from, flat, row_number() OVER in_order AS version_no,
        lag(flat) OVER in_order AS before
    FROM stored_versions
    WINDOW in_order AS (PARTITION BY resource_id ORDER BY effective_from, version_hash)
)
SELECT * FROM (
    SELECT resource_id, version_no,
        unnest([
            'active', 'gender', 'birth_date', 'family_name', 'given_name', 'full_name', 'phone', 'city', 'state',
            'country', 'postal_code'
        ]) AS column_name,
        effective_from AS changed_at, unnest(before[5:]) AS old_value, unnest(flat[5:]) AS new_value
    FROM versions
    WHERE version_no > 1
)
WHERE old_value IS DISTINCT FROM new_value
