SELECT observation_id, patient_id, encounter_id, code, code_display, value_num, value_unit, effective_datetime
FROM quantities
