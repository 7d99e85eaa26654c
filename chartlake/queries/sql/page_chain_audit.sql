SELECT p.resource, p.run_id, p.slice_no, p.page_no, p.next_url,
    CASE WHEN p.format = 'xml' THEN 'xml' WHEN p.bundle IS NULL THEN 'unreadable'
        WHEN p.next_url IS NULL AND f.page_no IS NULL THEN 'last' WHEN p.next_url IS NULL THEN 'unlinked'
        WHEN f.page_no IS NULL THEN 'lost' WHEN f.api_url = p.next_url THEN 'linked' ELSE 'mismatch' END AS link_state,
    p.page_no > 0 AND b.page_no IS NULL AS follows_gap
FROM landed_pages p
LEFT JOIN landed_pages f ON (f.resource, f.run_id, f.slice_no, f.page_no) = (p.resource, p.run_id, p.slice_no,
    p.page_no + 1)
LEFT JOIN landed_pages b ON (b.resource, b.run_id, b.slice_no, b.page_no) = (p.resource, p.run_id, p.slice_no,
    p.page_no - 1)
