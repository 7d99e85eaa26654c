SELECT resource_id AS condition_id, patient_id, encounter_id, clinical_status, code, code_display, onset_datetime,
    recorded_date, fhir_last_updated
FROM current_condition
