SELECT patient_id, full_name, fact.resource_id AS condition_id, clinical_status, code, code_display, onset_datetime,
    encounter_id
FROM current_condition fact JOIN current_patient person ON person.resource_id = patient_id
