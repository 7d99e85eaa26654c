SELECT resource, run_id, slice_no, page_no, entry_no, @text(entry, '$.fullUrl') AS full_url,
    @text(document, '$.resourceType') AS document_type, resource_id,
    len(list_distinct(json_keys(document)))::INT AS member_count, raw_json
FROM page_entries
