WITH delivered AS (
    SELECT resource, @utc(extraction_timestamp) AS merged_at, count(*) AS bronze_rows,
        count(*) - count(id) AS dropped_rows,
        count(id) - count(DISTINCT id) AS duplicate_rows
    FROM (SELECT *, nullif(@strip(resource_id), '') AS id FROM all_bronze)
    GROUP BY ALL
)
SELECT resource, merged_at AS extraction_timestamp, bronze_rows, dropped_rows, duplicate_rows,
    count(*) FILTER (verdict = 'new') AS new_rows, count(*) FILTER (verdict = 'changed') AS changed_rows,
    count(*) FILTER (verdict = 'unchanged') AS unchanged_rows, count(*) FILTER (verdict = 'stale') AS stale_rows
FROM delivered LEFT JOIN (@merges(bronze_batches, no_versions, flat)) USING (resource, merged_at)
GROUP BY ALL
