WITH active AS (
    SELECT user_id, action_day AS day, min(action_day) OVER (PARTITION BY user_id) AS first_day
    FROM ($active_days)
)
SELECT action_day, count(*) FILTER (day = action_day) AS daily_users,
       count(*) FILTER (first_day = action_day) AS new_users,
       count(DISTINCT user_id) AS weekly_users, daily_users / weekly_users AS stickiness
FROM (SELECT DISTINCT day AS action_day FROM active)
JOIN active ON day BETWEEN action_day - 6 AND action_day
GROUP BY action_day
