SELECT patient_id, count(*) FILTER (kind = 'encounter') AS encounter_count,
    count(*) FILTER (kind = 'observation') AS observation_count,
        count(*) FILTER (kind = 'condition') AS condition_count,
    min(patient_reference) AS example_reference
FROM (
    SELECT 'encounter' AS kind, patient_id, patient_reference FROM current_encounter
    UNION ALL SELECT 'observation' AS kind, patient_id, patient_reference FROM current_observation
    UNION ALL SELECT 'condition' AS kind, patient_id, patient_reference FROM current_condition
)
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT resource_id FROM current_patient)
GROUP BY ALL
