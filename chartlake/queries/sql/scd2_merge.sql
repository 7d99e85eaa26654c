WITH delivered AS (SELECT * FROM bronze_batches WHERE resource = 'Patient')
SELECT
    flat[1] AS resource_id, flat[2] AS resource_type, flat[3] AS resource_version_id,
    flat[4] AS fhir_last_updated, flat[5]::BOOLEAN AS active, flat[6] AS gender, flat[7] AS birth_date,
    flat[8] AS family_name, flat[9] AS given_name, flat[10] AS full_name, flat[11] AS phone, flat[12] AS city,
    flat[13] AS state, flat[14] AS country, flat[15] AS postal_code,
    extraction_timestamp, version_hash, effective_from, effective_to, is_current
FROM (@history(delivered, stored_versions, version_hash))
