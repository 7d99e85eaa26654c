WITH delivered AS (
    SELECT * EXCLUDE (run_id), TIMESTAMP '2025-03-15 01:00:00' AS merged_at, 'daily' AS run_id
    FROM (SELECT * FROM all_clean UNION ALL BY NAME SELECT * FROM landed_clean)
),
merged AS (@history(delivered, stored_versions, version_hash))
SELECT r.resource,
    (SELECT count(*) FROM all_bronze b WHERE b.resource = r.resource)
        + (SELECT count(*) FROM landed_rows l WHERE l.resource = r.resource) AS bronze_rows,
    (SELECT count(*) FROM landed_rows l WHERE l.resource = r.resource) AS appended_rows,
    count(resource_id) AS total_versions,
    count(*) FILTER (is_current) AS current_rows,
    count(*) FILTER (NOT is_current) AS historical_rows,
    count(run_id) AS opened_versions,
    count(*) FILTER (NOT is_current)
        - (SELECT count(*) FROM stored_versions s WHERE s.resource = r.resource AND NOT s.is_current)
            AS closed_versions,
    count(*) FILTER (is_current) AS gold_rows
FROM resources r LEFT JOIN merged m ON m.resource = r.resource
GROUP BY r.resource
