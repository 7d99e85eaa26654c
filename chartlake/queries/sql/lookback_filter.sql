SELECT resource_id, resource_version_id, fhir_last_updated, patient_id, run_id, @instant(update_text) AS updated_at
FROM (SELECT *, @strip(fhir_last_updated) AS update_text FROM bronze_observation)
WHERE updated_at >= '2025-03-09'
