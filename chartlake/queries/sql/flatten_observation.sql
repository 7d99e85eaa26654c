SELECT run_id, slice_no, page_no, entry_no,
    resource_id, resource_type, resource_version_id, fhir_last_updated, status, code_system, code, code_display,
    patient_id, patient_reference, encounter_id, encounter_reference, effective_datetime, value, value_unit,
    value_type
FROM landed_observation
