SELECT lower(resource) AS resource, api_url, api_call_timestamp, saved_timestamp, entry_no,
    resource_id, resource_version_id, fhir_last_updated
FROM page_entries SEMI JOIN resources USING (resource)
WHERE resource_id <> ''
