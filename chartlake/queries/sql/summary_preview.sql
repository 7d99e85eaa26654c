SELECT * FROM patient_counts ORDER BY patient_id LIMIT 50
