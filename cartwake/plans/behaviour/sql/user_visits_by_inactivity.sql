WITH marked AS (
    SELECT *, lag(action_time) OVER (PARTITION BY user_id ORDER BY action_time) AS previous,
           previous IS NULL OR action_time > previous + INTERVAL 1800 SECONDS AS is_start
    FROM (SELECT DISTINCT * FROM ($utc_actions))
    WHERE user_id IS NOT NULL AND action_time IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY action_time) AS visit_no
    FROM marked
)
SELECT user_id, visit_no, min(action_time) AS started_at, max(action_time) AS ended_at,
       count(*) AS action_count, count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY ALL
