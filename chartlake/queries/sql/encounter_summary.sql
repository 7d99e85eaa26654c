WITH facts AS (
    SELECT 'observation' AS kind, encounter_id, patient_id FROM current_observation
    UNION ALL SELECT 'condition', encounter_id, patient_id FROM current_condition
)
SELECT encounter_id, e.patient_id, class_code,
    if(ended_at >= started_at, (epoch_us(ended_at) - epoch_us(started_at)) // 1000000, NULL) AS duration_seconds,
    count(*) FILTER (kind = 'observation') AS observation_count,
        count(*) FILTER (kind = 'condition') AS condition_count,
    count(*) FILTER (f.patient_id <> e.patient_id) AS other_patient_count
FROM timed_encounters e LEFT JOIN facts f USING (encounter_id)
GROUP BY ALL
