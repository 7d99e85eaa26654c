SELECT resource_type, count(*) AS row_count
FROM (
    SELECT resource_type FROM bronze_patient
    UNION ALL SELECT resource_type FROM bronze_encounter
    UNION ALL SELECT resource_type FROM bronze_observation
    UNION ALL SELECT resource_type FROM bronze_condition
)
GROUP BY ALL
