WITH RECURSIVE
matches AS MATERIALIZED (
    SELECT a.resource_id AS one, b.resource_id AS other
    FROM current_patient a JOIN current_patient b
        ON lower(a.full_name) = lower(b.full_name) AND a.birth_date = b.birth_date
    WHERE a.full_name <> '' AND a.birth_date <> ''
    UNION
    SELECT a.resource_id, b.resource_id
    FROM current_patient a JOIN current_patient b ON lower(a.given_name) = lower(b.given_name) AND a.phone = b.phone
    WHERE a.given_name <> '' AND a.phone <> ''
),
connected AS (
    SELECT resource_id AS patient_id, resource_id AS member FROM current_patient
    UNION
    SELECT patient_id, other FROM connected JOIN matches ON one = member
)
SELECT patient_id, min(member) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY ALL
