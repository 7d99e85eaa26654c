WITH incoming AS (SELECT resource_id, updated_at, @joined_hash(flat) AS incoming_hash FROM current_patient),
compared AS (
    SELECT resource_id, incoming_hash, count(version_hash) AS stored,
        bool_or(@older(i.updated_at, s.updated_at)) AS stale,
        count(*) FILTER (version_hash <> incoming_hash) AS different
    FROM incoming i FULL JOIN (SELECT * FROM stored_versions WHERE is_current) s USING (resource_id)
    GROUP BY ALL
)
SELECT resource_id,
    CASE WHEN incoming_hash IS NULL THEN 'absent' WHEN stored = 0 THEN 'new' WHEN stale THEN 'stale'
        WHEN different = 0 THEN 'unchanged' ELSE 'changed' END AS change_type,
    incoming_hash,
    if(change_type = 'changed', different, 0) AS versions_closed,
    change_type = 'new' OR (change_type = 'changed' AND different = stored) AS opens_version
FROM compared
