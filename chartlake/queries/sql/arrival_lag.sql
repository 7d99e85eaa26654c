SELECT resource, lag_days, count(*) AS update_count,
    sum(count(*)) OVER (PARTITION BY resource ORDER BY lag_days) / sum(count(*)) OVER (PARTITION BY resource)
        AS cumulative_share
FROM (
    SELECT resource, (min(extraction_timestamp)::DATE - updated_at::DATE)::INT AS lag_days
    FROM all_clean
    WHERE updated_at IS NOT NULL
    GROUP BY resource, resource_id, updated_at
)
GROUP BY resource, lag_days
