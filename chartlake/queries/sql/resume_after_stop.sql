SELECT resource, resource_id, run_id, flat[3] AS resource_version_id, flat[4] AS fhir_last_updated,
    effective_from, effective_to, is_current, bronze_copies
FROM landed_history
JOIN (SELECT resource, resource_id, count(*) AS bronze_copies FROM landed_clean GROUP BY ALL)
    USING (resource, resource_id)
