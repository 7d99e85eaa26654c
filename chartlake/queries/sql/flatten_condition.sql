SELECT run_id, slice_no, page_no, entry_no,
    resource_id, resource_type, resource_version_id, fhir_last_updated, clinical_status, verification_status,
    code_system, code, code_display, patient_id, patient_reference, encounter_id, encounter_reference,
    onset_datetime, recorded_date
FROM landed_condition
