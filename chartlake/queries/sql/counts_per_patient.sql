SELECT patient_id, sum(encounter)::BIGINT AS encounter_count, sum(observation)::BIGINT AS observation_count,
    sum(condition)::BIGINT AS condition_count
FROM (
    SELECT patient_id, 1 AS encounter, 0 AS observation, 0 AS condition FROM current_encounter
    UNION ALL SELECT patient_id, 0, 1, 0 FROM current_observation
    UNION ALL SELECT patient_id, 0, 0, 1 FROM current_condition
)
WHERE patient_id IS NOT NULL
GROUP BY ALL
