WITH unassigned AS (
    SELECT resource_id AS observation_id, patient_id, @instant(effective_datetime) AS observed_at
    FROM current_observation
    WHERE encounter_id IS NULL AND patient_id IS NOT NULL AND observed_at IS NOT NULL
)
SELECT o.observation_id, o.patient_id, o.observed_at, count(e.encounter_id) AS candidate_count,
    first(e.encounter_id ORDER BY e.started_at DESC, e.encounter_id) AS matched_encounter_id
FROM unassigned o
LEFT JOIN timed_encounters e ON e.patient_id = o.patient_id AND o.observed_at BETWEEN e.started_at AND e.ended_at
GROUP BY ALL
