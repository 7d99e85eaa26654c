SELECT if(grouping(gender) = 0, 'gender', 'state') AS dimension, coalesce(gender, state) AS dimension_value,
    count(*) AS patient_count, sum(encounter_count)::BIGINT AS encounter_count,
    sum(observation_count)::BIGINT AS observation_count, sum(condition_count)::BIGINT AS condition_count
FROM patient_counts
GROUP BY GROUPING SETS (gender, state)
