WITH RECURSIVE extras AS (
    SELECT slice_no, resource,
        max(assignment) FILTER (param_name = '_count') AS size,
        max(assignment) FILTER (param_name = '_lastUpdated') AS bounds,
        string_agg(assignment, '&' ORDER BY param_name) FILTER (param_name NOT IN ('_count', '_lastUpdated')) AS others
    FROM (
        SELECT *, replace(url_encode(param_name) || '=' || url_encode(param_value), '%20', '+') AS assignment
        FROM search_params
    )
    GROUP BY ALL
), windows AS (
    SELECT slice_no, resource, DATE '2025-03-03' + days::INT AS window_date,
        rtrim(base_url, '/') || '/' || resource || '?' || concat_ws(
            '&',
            coalesce(size, '_count=' || coalesce(page_size, 50)),
            coalesce(bounds, '_lastUpdated=ge' || window_date),
            if(bounds IS NULL AND days < 14, '_lastUpdated=lt' || window_date + 1, NULL),
            others
        ) AS first_url
    FROM source_endpoints CROSS JOIN resources LEFT JOIN extras USING (slice_no, resource), range(15) period(days)
), replies AS MATERIALIZED (
    @answers(window_responses, 5)
), reached AS (
    SELECT *, first_url AS api_url, [first_url] AS visited FROM windows
    UNION ALL
    SELECT slice_no, resource, window_date, first_url, next_url, list_append(visited, next_url)
    FROM reached JOIN replies USING (api_url)
    WHERE NOT list_contains(visited, next_url)
), tried AS (
    -- The first run stops at the first URL that takes more than three attempts.
    SELECT *, coalesce(attempt, 5) AS made, least(made, 3) AS made_first,
        min(len(visited)) FILTER (coalesce(attempt, 5) > 3) OVER (PARTITION BY slice_no, resource, window_date) AS stop
    FROM reached LEFT JOIN replies USING (api_url)
)
SELECT slice_no, resource, window_date, first_url,
    CASE WHEN stop IS NULL THEN 1 WHEN count(attempt) = count(*) THEN 2 END AS loaded_in_run,
    max(api_url) FILTER (attempt IS NULL) AS pending_url,
    if(pending_url IS NULL, count(*), 0) AS pages,
    if(pending_url IS NULL, coalesce(sum(kept), 0), 0)::BIGINT AS bronze_rows,
    sum(if(len(visited) > stop, 0, made_first * (made_first - 1)) + if(stop IS NULL, 0, made * (made - 1)))::BIGINT
        AS wait_seconds
FROM tried
GROUP BY slice_no, resource, window_date, first_url, stop
