SELECT
    resource_id, resource_type, resource_version_id, fhir_last_updated, clinical_status, verification_status,
    code_system, code, code_display, patient_id, patient_reference, encounter_id, encounter_reference,
    onset_datetime, recorded_date,
    @joined_hash(flat) AS version_hash, TIMESTAMP '2025-03-13' AS effective_from, NULL::TIMESTAMP AS effective_to,
    true AS is_current
FROM current_condition
