SELECT run_id, slice_no, page_no, entry_no,
    resource_id, resource_type, resource_version_id, fhir_last_updated, status, class_code, type_system,
    type_code, type_display, patient_id, patient_reference, period_start, period_end
FROM landed_encounter
