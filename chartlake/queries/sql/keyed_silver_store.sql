WITH busiest AS (
    SELECT resource_id FROM clean_observation GROUP BY ALL ORDER BY count(*) DESC, resource_id LIMIT 10
), delivered AS (
    SELECT * FROM bronze_batches SEMI JOIN busiest USING (resource_id) WHERE resource = 'Observation'
), documents AS (
    SELECT resource_id, merged_at AS effective_from, raw_json
    FROM delivered QUALIFY @is_newest((resource_id, merged_at))
)
SELECT unnest(if(is_current, ['current', 'history'], ['history'])) AS read_from,
    resource_id, flat[3] AS resource_version_id, flat[4] AS fhir_last_updated, flat[5] AS status,
    flat[9] AS patient_id, flat[14] AS value, raw_json, effective_from, effective_to, is_current
FROM (@history(delivered, no_versions, flat)) JOIN documents USING (resource_id, effective_from)
