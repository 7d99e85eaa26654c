WITH weekly AS (
    SELECT user_id, event_id, event_type, date_trunc('week', ts)::TIMESTAMP + INTERVAL 7 DAY AS effective_from
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, effective_from ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST
    ) = 1
),
opened AS (
    SELECT * FROM weekly
    WINDOW weeks AS (PARTITION BY user_id ORDER BY effective_from)
    QUALIFY row_number() OVER weeks = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER weeks
)
SELECT *, lead(effective_from) OVER (PARTITION BY user_id ORDER BY effective_from) AS effective_to,
    effective_to IS NULL AS is_current
FROM opened
