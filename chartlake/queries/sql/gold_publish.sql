SELECT 'gold_dim_patient' AS object_name, 'table' AS object_type, count(*) AS row_count, count(*) AS patient_count
    FROM current_patient
UNION ALL SELECT 'gold_dim_condition_code', 'table', count(*), NULL FROM code_dimension
UNION ALL SELECT 'gold_fact_encounter', 'table', count(*), count(DISTINCT patient_id) FROM current_encounter
UNION ALL SELECT 'gold_fact_observation', 'table', count(*), count(DISTINCT patient_id) FROM current_observation
UNION ALL SELECT 'gold_fact_condition', 'table', count(*), count(DISTINCT patient_id) FROM current_condition
UNION ALL SELECT 'gold_vw_patient_summary', 'view', count(*), count(DISTINCT patient_id) FROM patient_counts
UNION ALL SELECT 'gold_vw_encounters_by_patient', 'view', count(*), count(DISTINCT patient_id)
    FROM current_encounter WHERE patient_id IN (SELECT resource_id FROM current_patient)
UNION ALL SELECT 'gold_vw_conditions_by_patient', 'view', count(*), count(DISTINCT patient_id)
    FROM current_condition WHERE patient_id IN (SELECT resource_id FROM current_patient)
UNION ALL SELECT 'gold_vw_observations_numeric', 'view', count(*), count(DISTINCT patient_id) FROM quantities
