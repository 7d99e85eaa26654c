WITH judged AS (
    SELECT *, CASE sign(load_order - min(load_order) FILTER (attempt IS NULL) OVER (PARTITION BY slice_no))
        WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS outcome
    FROM requests
)
SELECT slice_no, resource, outcome, count(*) FILTER (outcome = 'loaded') AS pages,
    coalesce(sum(entry_count) FILTER (outcome = 'loaded'), 0)::BIGINT AS entries,
    coalesce(sum(kept) FILTER (outcome = 'loaded'), 0)::BIGINT AS bronze_rows
FROM judged
GROUP BY ALL
