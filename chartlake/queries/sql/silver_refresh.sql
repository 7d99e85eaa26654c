WITH delivered AS (SELECT *, TIMESTAMP '2025-03-13' AS merged_at, '' AS run_id FROM all_clean)
SELECT resource, resource_id, flat[3] AS resource_version_id, flat[4] AS fhir_last_updated,
    version_hash, effective_from, effective_to, is_current
FROM (@history(delivered, stored_versions, version_hash))
