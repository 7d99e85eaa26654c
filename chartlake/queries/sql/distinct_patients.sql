SELECT count(*) AS patient_count, count(*) FILTER (encounter_count > 0) AS with_encounters,
    count(*) FILTER (observation_count > 0) AS with_observations,
        count(*) FILTER (condition_count > 0) AS with_conditions,
    count(*) FILTER (greatest(encounter_count, observation_count, condition_count) = 0) AS without_activity
FROM patient_counts
