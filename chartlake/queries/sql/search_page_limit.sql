SELECT slice_no, resource,
    CASE WHEN bool_or(page_no < 2 AND attempt IS NULL) THEN 'failed' WHEN max(page_no) = 2 THEN 'limited'
        ELSE 'complete' END AS outcome,
    count(attempt) FILTER (page_no < 2) AS pages,
    coalesce(sum(entry_count) FILTER (page_no < 2), 0)::BIGINT AS entries,
    min(api_url) FILTER (page_no = 2 OR attempt IS NULL) AS pending_url
FROM requests
WHERE page_no <= 2
GROUP BY ALL
