WITH weeks AS (
    SELECT user_id, date_trunc('week', action_day)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM ($active_days)
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL
)
SELECT cohort_week, (week - cohort_week) // 7 AS week_offset,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_users
