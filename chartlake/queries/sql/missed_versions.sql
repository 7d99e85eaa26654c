SELECT resource, resource_id, version AS after_version,
    lead(version) OVER (PARTITION BY resource, resource_id ORDER BY version) AS before_version,
    before_version - version - 1 AS missed_count
FROM (SELECT DISTINCT resource, resource_id, @version(resource_version_id) AS version FROM all_clean)
WHERE version IS NOT NULL
QUALIFY missed_count > 0
