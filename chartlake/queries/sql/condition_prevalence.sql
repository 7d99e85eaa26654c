WITH coded AS (
    SELECT * FROM current_condition WHERE code IS NOT NULL AND patient_id IN (SELECT resource_id FROM current_patient)
)
SELECT code_system, code, first(code_display ORDER BY uses DESC, code_display) AS code_display,
    count(*) AS condition_count, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (clinical_status = 'active') AS active_patients,
    active_patients / (SELECT count(*) FROM current_patient) AS prevalence
FROM (SELECT *, count(code_display) OVER (PARTITION BY code_system, code, code_display) AS uses FROM coded)
GROUP BY code_system, code
