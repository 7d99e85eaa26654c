WITH records AS (
    SELECT resource, resource_id, count(*) AS versions, count(*) FILTER (is_current) AS open
    FROM (@history(bronze_batches, no_versions, flat))
    GROUP BY ALL
)
SELECT resource, coalesce(sum(versions), 0)::BIGINT AS total_versions, coalesce(sum(open), 0)::BIGINT AS current_rows,
    total_versions - current_rows AS historical_rows, count(*) FILTER (versions > 1) AS changed_records,
    coalesce(max(versions), 0) AS max_versions
FROM resources LEFT JOIN records USING (resource)
GROUP BY resource
