SELECT class_code, census_date, count(*) AS under_way, count(*) FILTER (census_date = started_at::DATE) AS started,
    count(*) FILTER (census_date = ended_at::DATE) AS ended, count(DISTINCT patient_id) AS patient_count
FROM (
    SELECT *, unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY))::DATE AS census_date
    FROM timed_encounters
    WHERE ended_at >= started_at
)
GROUP BY ALL
