SELECT resource, run_id, slice_no, page_no, format, api_url, api_call_timestamp, saved_timestamp,
    lower(resource) || strftime(saved_timestamp, '/%Y/%m/%d') AS landing_path,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM landed_pages
