SELECT action_time::DATE AS action_day, category_id, $kind_counts, max(log_date) AS last_log_date
FROM ($category_occurrences)
GROUP BY ALL
