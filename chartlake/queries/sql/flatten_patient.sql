SELECT run_id, slice_no, page_no, entry_no,
    resource_id, resource_type, resource_version_id, fhir_last_updated, active, gender, birth_date, family_name,
    given_name, full_name, phone, city, state, country, postal_code
FROM landed_patient
