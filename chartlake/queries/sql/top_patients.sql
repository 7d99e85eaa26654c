SELECT row_number() OVER (ORDER BY observation_count DESC, patient_id)::INT AS patient_rank, *
FROM patient_counts
QUALIFY patient_rank <= 20
