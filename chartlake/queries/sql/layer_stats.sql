WITH stored AS (
    SELECT 'bronze_patient' AS table_name, resource_type, resource_id, true AS is_current FROM bronze_patient
    UNION ALL SELECT 'bronze_encounter' AS table_name, resource_type, resource_id, true AS is_current
        FROM bronze_encounter
    UNION ALL SELECT 'bronze_observation' AS table_name, resource_type, resource_id, true AS is_current
        FROM bronze_observation
    UNION ALL SELECT 'bronze_condition' AS table_name, resource_type, resource_id, true AS is_current
        FROM bronze_condition
    UNION ALL SELECT 'patient_history' AS table_name, resource_type, resource_id, is_current FROM patient_history
    UNION ALL SELECT 'encounter_snapshot' AS table_name, resource_type, resource_id, true AS is_current
        FROM encounter_snapshot
),
described AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS names
    FROM information_schema.columns
    WHERE table_name SIMILAR TO 'bronze_.*|patient_history|encounter_snapshot'
    GROUP BY ALL
)
SELECT table_name, resource_type, count(is_current) AS row_count, count(*) FILTER (is_current) AS current_rows,
    count(DISTINCT resource_id) AS distinct_ids, if(row_count = 0, '', min(names)) AS column_names
FROM described LEFT JOIN stored USING (table_name)
GROUP BY table_name, resource_type
