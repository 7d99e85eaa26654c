WITH arrived AS (
    SELECT *, extraction_timestamp + to_hours(day(extraction_timestamp) % 2 * 84) AS effective_from,
        [coalesce(updated_at, '-infinity'), extraction_timestamp] AS recency
    FROM clean_observation
    QUALIFY @is_newest((resource_id, extraction_timestamp))
), fresh AS (
    SELECT * FROM arrived
    QUALIFY recency = max(recency) OVER (PARTITION BY resource_id ORDER BY effective_from, extraction_timestamp)
), opened AS (
    SELECT * FROM fresh
    QUALIFY flat IS DISTINCT FROM lag(flat)
        OVER (PARTITION BY resource_id ORDER BY effective_from, extraction_timestamp)
)
SELECT resource_id, resource_type, resource_version_id, fhir_last_updated, status, code_system, code, code_display,
    patient_id, patient_reference, encounter_id, encounter_reference, effective_datetime, value, value_unit, value_type,
    extraction_timestamp, effective_from,
    lead(effective_from) OVER (PARTITION BY resource_id ORDER BY effective_from, extraction_timestamp) AS effective_to,
    effective_to IS NULL AS is_current
FROM opened
