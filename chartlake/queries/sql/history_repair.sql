WITH kept AS (
    SELECT * FROM stored_versions
    QUALIFY row_number() OVER (
        PARTITION BY resource_id, effective_from ORDER BY is_current IS TRUE DESC, version_hash DESC
    ) = 1
), mended AS (
    SELECT *, lead(effective_from) OVER (PARTITION BY resource_id ORDER BY effective_from) AS next_from,
        @joined_hash(flat) AS true_hash
    FROM kept
)
SELECT resource_id, effective_from, resource_version_id, fhir_last_updated,
    next_from AS effective_to, next_from IS NULL AS is_current, true_hash AS version_hash,
    next_from IS DISTINCT FROM mended.effective_to AS end_changed,
    (next_from IS NULL) IS DISTINCT FROM mended.is_current AS flag_changed,
    true_hash IS DISTINCT FROM mended.version_hash AS hash_changed
FROM mended
