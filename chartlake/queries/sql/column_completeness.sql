WITH flat_columns AS (
    SELECT resource, column_name, ordinal_position AS place
    FROM resources JOIN information_schema.columns ON table_name = 'bronze_' || lower(resource)
    QUALIFY place < max(place) FILTER (column_name = 'raw_json') OVER (PARTITION BY resource)
),
records AS (SELECT * FROM all_clean QUALIFY @is_newest((resource, resource_id)))
SELECT resource, column_name, count(flat) AS row_count, count(flat) - count(flat[place]) AS null_count,
    count(*) FILTER (flat[place] = '') AS empty_count, count(DISTINCT flat[place]) AS distinct_count,
    max(length(flat[place]))::INT AS max_length
FROM flat_columns LEFT JOIN records USING (resource)
GROUP BY ALL
