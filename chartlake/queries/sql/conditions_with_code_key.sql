SELECT c.resource_id AS condition_id, c.patient_id, c.code, d.condition_code_sk,
    (SELECT count(*) FROM code_dimension m WHERE m.code = c.code) AS code_matches
FROM current_condition c
LEFT JOIN code_dimension d ON d.code = c.code
    AND d.code_system IS NOT DISTINCT FROM c.code_system AND d.code_display IS NOT DISTINCT FROM c.code_display
