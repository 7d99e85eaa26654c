WITH stored AS (
    SELECT resource, @utc(api_call_timestamp) AS api_call_timestamp, count(*) AS rows FROM all_bronze GROUP BY ALL
),
logged AS (
    SELECT resource, api_call_timestamp, count(*) AS lines, arg_max_null(bronze_rows, line_no) AS logged_rows
    FROM log_records
    WHERE resource IS NOT NULL AND api_call_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT resource, api_call_timestamp, coalesce(rows, 0) AS stored_rows, coalesce(lines, 0) AS log_lines, logged_rows,
    CASE WHEN lines IS NULL THEN 'unlogged' WHEN logged_rows IS NULL THEN 'uncounted'
        WHEN logged_rows = stored_rows THEN 'match' ELSE 'mismatch' END AS verdict
FROM stored FULL JOIN logged USING (resource, api_call_timestamp)
