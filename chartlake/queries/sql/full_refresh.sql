WITH facts AS (
    SELECT resource, flat[if(resource = 'Observation', 9, 10)] AS patient_id FROM landed_history WHERE is_current
)
SELECT resource_id AS patient_id, flat[10] AS full_name, flat[6] AS gender, flat[7] AS birth_date,
    flat[12] AS city, flat[13] AS state,
    (SELECT count(*) FROM facts f WHERE f.resource = 'Encounter' AND f.patient_id = p.resource_id) AS encounter_count,
    (SELECT count(*) FROM facts f WHERE f.resource = 'Observation' AND f.patient_id = p.resource_id)
        AS observation_count,
    (SELECT count(*) FROM facts f WHERE f.resource = 'Condition' AND f.patient_id = p.resource_id) AS condition_count
FROM landed_history p
WHERE resource = 'Patient' AND is_current
