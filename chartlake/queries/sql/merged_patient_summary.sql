SELECT if(in_loop, c.patient_id, survivor_id) AS patient_id, count(*) AS record_count,
    sum(encounter_count)::BIGINT AS encounter_count, sum(observation_count)::BIGINT AS observation_count,
    sum(condition_count)::BIGINT AS condition_count
FROM patient_counts c JOIN survivors USING (patient_id)
GROUP BY ALL
