SELECT DISTINCT user_id, action_time::DATE AS action_day
FROM ($utc_actions)
WHERE user_id IS NOT NULL AND action_time IS NOT NULL
