SELECT resource_id AS observation_id, patient_id, encounter_id, status, code, code_display, effective_datetime,
    value, value_unit, value_type, fhir_last_updated
FROM current_observation
