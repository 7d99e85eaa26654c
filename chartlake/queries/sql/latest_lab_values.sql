SELECT patient_id, code, value_unit, observation_id, observed_at, value_num,
    lag(value_num) OVER in_time AS previous_value,
    row_number() OVER in_time AS result_count
FROM quantities
WHERE patient_id IS NOT NULL AND code IS NOT NULL AND value_num IS NOT NULL AND observed_at IS NOT NULL
WINDOW in_time AS (PARTITION BY patient_id, code, value_unit ORDER BY observed_at, observation_id)
QUALIFY lead(observation_id) OVER in_time IS NULL
