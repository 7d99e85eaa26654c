SELECT resource, field_name, count(*) AS row_count, count(*) / max(table_rows) AS row_share,
    min(extracted) AS first_seen, max(extracted) AS last_seen
FROM (
    SELECT resource, table_rows, @utc(extraction_timestamp) AS extracted,
        unnest(list_distinct(json_keys(@object(raw_json)))) AS field_name
    FROM (SELECT *, count(*) OVER (PARTITION BY resource) AS table_rows FROM all_bronze)
)
GROUP BY ALL
