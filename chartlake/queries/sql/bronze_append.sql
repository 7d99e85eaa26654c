SELECT resource_type, resource_id, resource_version_id, fhir_last_updated, run_id, batch_time AS extraction_timestamp,
    api_call_timestamp, batch_time AS saved_timestamp, batch_time AS load_timestamp, api_url_or_params, raw_json
FROM page_entries JOIN landed_fetches USING (resource, run_id, slice_no) SEMI JOIN resources USING (resource)
WHERE resource_id <> ''
