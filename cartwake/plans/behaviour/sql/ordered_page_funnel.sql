WITH sessions AS (
    SELECT list_reduce(list(page_id ORDER BY action_time, action_id),
                       lambda done, page: if(page = done + 1, page, done), 0::BIGINT) AS steps
    FROM ($page_visits)
    GROUP BY session_id
), counts AS (
    SELECT step_no, step_no AS page_id, count(steps) AS session_count
    FROM range(1, 8) AS path(step_no) LEFT JOIN sessions ON steps >= step_no
    GROUP BY step_no
)
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY step_no), 0) AS step_rate,
       session_count / nullif(first(session_count) OVER (ORDER BY step_no), 0) AS overall_rate
FROM counts
