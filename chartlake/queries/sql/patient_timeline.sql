SELECT patient_id, row_number() OVER in_time AS event_no, resource, resource_id, code, event_at,
    lag(event_at) OVER in_time AS previous_event_at
FROM (
    SELECT patient_id, 'Encounter' AS resource, resource_id, type_code AS code, started_at AS event_at
        FROM timed_encounters
    UNION ALL SELECT patient_id, 'Observation', resource_id, code, @instant(effective_datetime) FROM current_observation
    UNION ALL SELECT patient_id, 'Condition', resource_id, code,
        coalesce(@instant(onset_datetime), @instant(recorded_date))
        FROM current_condition
)
WHERE patient_id IS NOT NULL AND event_at IS NOT NULL
WINDOW in_time AS (PARTITION BY patient_id ORDER BY event_at, resource, resource_id)
