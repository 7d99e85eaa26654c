SELECT
    resource_id, resource_type, resource_version_id, fhir_last_updated, active, gender, birth_date, family_name,
    given_name, full_name, phone, city, state, country, postal_code, raw_json, extraction_timestamp
FROM clean_patient
