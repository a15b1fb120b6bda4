WITH neighbours AS (
    SELECT
        action_id,
        lag(user_id IGNORE NULLS) OVER in_order AS earlier,
        lead(user_id IGNORE NULLS) OVER in_order AS later
    FROM (SELECT DISTINCT * FROM user_visit_action WHERE session_id <> '' AND action_time IS NOT NULL)
    WINDOW in_order AS (PARTITION BY session_id ORDER BY action_time, action_id)
)
SELECT
    action_id,
    session_id,
    action_time,
    coalesce(user_id, earlier, later) AS resolved_user_id,
    CASE
        WHEN user_id IS NOT NULL THEN 'own'
        WHEN earlier IS NOT NULL THEN 'earlier'
        WHEN later IS NOT NULL THEN 'later'
        ELSE 'guest'
    END AS user_source
FROM user_visit_action
LEFT JOIN neighbours USING (action_id)
