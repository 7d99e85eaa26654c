WITH delivered AS (SELECT * FROM bronze_batches WHERE resource = 'Patient')
SELECT resource_id, flat[12] AS city, flat[13] AS state, flat[14] AS country, flat[15] AS postal_code,
    flat[4] AS fhir_last_updated, effective_from, effective_to, is_current
FROM (@history(delivered, no_versions, flat[12:15]))
