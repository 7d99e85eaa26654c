SELECT
    resource_id, resource_type, resource_version_id, fhir_last_updated, active, gender, birth_date, family_name,
    given_name, full_name, phone, city, state, country, postal_code,
    version_hash, effective_from, effective_to, is_current
FROM stored_versions
WHERE effective_from <= '2024-07-01 00:30:00' AND (effective_to IS NULL OR effective_to > '2024-07-01 00:30:00')
QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY effective_from DESC, version_hash DESC) = 1
