SELECT
    resource_id, resource_type, resource_version_id, fhir_last_updated, status, class_code, type_system,
    type_code, type_display, patient_id, patient_reference, period_start, period_end,
    @utc(extraction_timestamp) AS extraction_timestamp, run_id
FROM (SELECT * FROM encounter_snapshot UNION ALL BY NAME SELECT * FROM bronze_encounter)
