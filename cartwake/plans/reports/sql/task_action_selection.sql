SELECT task_id, coalesce(start_date <= end_date, false) AS is_valid, count(action_id) AS row_count,
       count(DISTINCT session_id) AS session_count, count(DISTINCT user_id) AS user_count
FROM analysis_task LEFT JOIN ($task_actions) USING (task_id)
GROUP BY ALL
