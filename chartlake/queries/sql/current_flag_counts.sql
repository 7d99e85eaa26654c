SELECT is_current, count(*) AS row_count FROM patient_history GROUP BY ALL
