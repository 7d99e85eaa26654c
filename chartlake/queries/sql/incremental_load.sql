WITH merged AS (SELECT * FROM (@history(landed_batches, stored_versions, version_hash)) WHERE resource = 'Patient'),
runs AS (
    SELECT run_id, max(batch_time) AS as_of, count(*) AS raw_pages, sum(entry_count)::BIGINT AS raw_entries
    FROM landed_pages WHERE resource = 'Patient' GROUP BY run_id
),
counted AS (
    SELECT *,
        (SELECT count(*) FROM landed_patient l WHERE l.run_id = r.run_id) AS bronze_rows,
        (SELECT count(DISTINCT resource_id) FROM landed_clean l WHERE l.run_id = r.run_id AND resource = 'Patient')
            AS clean_rows,
        (SELECT count(*) FROM merged m WHERE m.run_id = r.run_id) AS opened_versions,
        (SELECT count(*) FROM merged m WHERE m.effective_to = r.as_of) AS closed_versions
    FROM runs r
)
SELECT *,
    ((SELECT count(*) FROM stored_versions) + sum(opened_versions) OVER so_far)::BIGINT AS history_rows,
    ((SELECT count(*) FROM stored_versions
        WHERE is_current) + sum(opened_versions - closed_versions) OVER so_far)::BIGINT
        AS current_rows
FROM counted
WINDOW so_far AS (ORDER BY as_of, run_id)
