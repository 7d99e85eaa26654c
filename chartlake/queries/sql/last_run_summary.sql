WITH latest AS (
    SELECT * FROM log_records JOIN resources USING (resource)
    QUALIFY row_number() OVER (PARTITION BY resource ORDER BY saved_timestamp DESC NULLS LAST, line_no DESC) = 1
)
SELECT resource, load_order, run_id, pages, entries, bronze_rows, max(saved_timestamp) OVER () AS completed_at,
    (SELECT count(*) FROM current_patient) AS dim_patient,
    (SELECT count(*) FROM code_dimension) AS dim_condition_code,
    (SELECT count(*) FROM current_encounter) AS fact_encounter,
    (SELECT count(*) FROM current_observation) AS fact_observation,
    (SELECT count(*) FROM current_condition) AS fact_condition,
    (SELECT count(*) FROM patient_counts) AS gold_patient_summary
FROM latest
