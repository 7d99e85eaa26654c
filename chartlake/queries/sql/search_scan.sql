SELECT slice_no, resource, page_no, api_url, attempt, format, entry_count
FROM requests
QUALIFY bool_and(attempt IS NOT NULL) OVER (PARTITION BY slice_no, resource)
