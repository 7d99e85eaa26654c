WITH stays AS (SELECT * FROM timed_encounters WHERE class_code = 'IMP' AND patient_id IS NOT NULL
    AND ended_at >= started_at)
SELECT s.encounter_id, s.patient_id, s.started_at AS admitted_at, s.ended_at AS discharged_at,
    n.encounter_id AS next_encounter_id, n.started_at AS next_admitted_at,
    coalesce(n.started_at <= s.ended_at + INTERVAL 720 HOUR, false) AS readmitted
FROM stays s LEFT JOIN stays n ON n.patient_id = s.patient_id AND n.started_at > s.ended_at
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY n.started_at, n.encounter_id) = 1
