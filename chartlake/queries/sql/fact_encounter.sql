SELECT resource_id AS encounter_id, patient_id, status, class_code, type_code, type_display, period_start, period_end,
    fhir_last_updated
FROM current_encounter
