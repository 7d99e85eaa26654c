WITH has AS (
    SELECT patient_id, code, count(*) OVER (PARTITION BY code) AS patients
    FROM current_condition
    WHERE code <> '' AND patient_id IN (SELECT resource_id FROM current_patient)
    GROUP BY patient_id, code
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS both_patients, a.patients AS patients_a,
    b.patients AS patients_b,
    count(*) * (SELECT count(*) FROM current_patient) / (a.patients * b.patients) AS lift
FROM has a JOIN has b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.patients, b.patients
