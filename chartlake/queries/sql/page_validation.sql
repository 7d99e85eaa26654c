SELECT *, reason IN ('blank_id', 'other_type') AS reaches_bronze
FROM (
    SELECT resource, run_id, slice_no, page_no, -1 AS entry_no,
        CASE WHEN load_order IS NULL THEN 'unknown_resource' WHEN format = 'xml' THEN 'xml'
            WHEN bundle IS NULL THEN 'unreadable' END AS reason
    FROM landed_pages LEFT JOIN resources USING (resource)
    UNION ALL
    SELECT resource, run_id, slice_no, page_no, entry_no,
        CASE WHEN coalesce(resource_id, '') = '' THEN 'no_id' WHEN @strip(resource_id) = '' THEN 'blank_id'
            WHEN @text(document, '$.resourceType') IS DISTINCT FROM resource THEN 'other_type' END
    FROM page_entries SEMI JOIN resources USING (resource)
)
WHERE reason IS NOT NULL
