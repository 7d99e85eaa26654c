WITH delivered AS (SELECT * FROM bronze_batches WHERE resource = 'Observation')
SELECT
    flat[1] AS resource_id, flat[2] AS resource_type, flat[3] AS resource_version_id,
    flat[4] AS fhir_last_updated, flat[5] AS status, flat[6] AS code_system, flat[7] AS code,
    flat[8] AS code_display, flat[9] AS patient_id, flat[10] AS patient_reference, flat[11] AS encounter_id,
    flat[12] AS encounter_reference, flat[13] AS effective_datetime, flat[14] AS value, flat[15] AS value_unit,
    flat[16] AS value_type,
    effective_from, effective_to, is_current
FROM (@history(delivered, no_versions, flat))
