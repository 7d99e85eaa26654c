SELECT patient_id, full_name, gender, fact.resource_id AS encounter_id, status, class_code, type_display,
    period_start, period_end
FROM current_encounter fact JOIN current_patient person ON person.resource_id = patient_id
