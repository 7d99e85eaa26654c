SELECT code, value_unit, date_trunc('month', observed_at)::DATE AS month_start, count(*) AS result_count,
    count(DISTINCT patient_id) AS patient_count, min(value_num) AS min_value, max(value_num) AS max_value,
    avg(value_num) AS mean_value, median(value_num) AS median_value
FROM quantities
WHERE code IS NOT NULL AND value_num IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
