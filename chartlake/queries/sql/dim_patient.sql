SELECT resource_id AS patient_id, gender, birth_date, full_name, family_name, given_name, city, state, country, active,
    fhir_last_updated, @joined_hash(flat) AS version_hash, TIMESTAMP '2025-03-13' AS effective_from
FROM current_patient
