WITH links(link_name, parent) AS (
    VALUES ('encounter_patient', 'patient'), ('observation_patient', 'patient'), ('condition_patient', 'patient'),
        ('observation_encounter', 'encounter'), ('condition_encounter', 'encounter'), ('condition_code', 'code')
),
parents(parent, key) AS (
    SELECT 'patient', resource_id FROM current_patient
    UNION ALL SELECT 'encounter', resource_id FROM current_encounter
    UNION ALL SELECT 'code', code FROM code_dimension
),
children(link_name, child, key) AS (
    SELECT 'encounter_patient', resource_id, patient_id FROM current_encounter
    UNION ALL SELECT 'observation_patient', resource_id, patient_id FROM current_observation
    UNION ALL SELECT 'condition_patient', resource_id, patient_id FROM current_condition
    UNION ALL SELECT 'observation_encounter', resource_id, encounter_id FROM current_observation
    UNION ALL SELECT 'condition_encounter', resource_id, encounter_id FROM current_condition
    UNION ALL SELECT 'condition_code', resource_id, code FROM current_condition
)
SELECT link_name, count(DISTINCT child) AS child_rows, count(child) FILTER (c.key IS NULL) AS null_keys,
    count(c.key) FILTER (p.key IS NULL) AS orphan_rows, count(DISTINCT c.key) FILTER (p.key IS NULL) AS orphan_keys,
    count(p.key) AS joined_rows
FROM links l LEFT JOIN children c USING (link_name) LEFT JOIN parents p ON p.parent = l.parent AND p.key = c.key
GROUP BY link_name
