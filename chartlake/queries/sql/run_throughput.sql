WITH fetches AS (
    SELECT DISTINCT * EXCLUDE (line_no), epoch_us(saved_timestamp) - epoch_us(api_call_timestamp) AS micros
    FROM log_records
    WHERE resource IS NOT NULL AND saved_timestamp >= api_call_timestamp
)
SELECT *, entries / nullif(total_seconds, 0) AS entries_per_second
FROM (
    SELECT resource, api_call_timestamp::DATE AS run_date, count(*) AS fetch_count,
        coalesce(sum(pages), 0)::BIGINT AS pages, coalesce(sum(entries), 0)::BIGINT AS entries,
        sum(micros) / 1e6 AS total_seconds, max(micros) / 1e6 AS max_seconds
    FROM fetches
    GROUP BY ALL
)
