SELECT if(log_date < '2019-03-18', 'early', 'late') AS task_id, click_category_id AS category_id,
       count(*) AS click_count
FROM user_visit_action
WHERE click_category_id <> -1
GROUP BY ALL
