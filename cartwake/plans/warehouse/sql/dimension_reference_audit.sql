WITH used AS (
    SELECT 'city' AS dimension, city_id AS ref_id, log_date FROM user_visit_action
    UNION ALL
    SELECT 'product', click_product_id, log_date FROM user_visit_action WHERE click_product_id > -1
    UNION ALL
    SELECT 'user', user_id, log_date FROM user_visit_action
), listed AS (
    SELECT 'city' AS dimension, city_id AS ref_id, count(*) AS matches FROM city_info GROUP BY ALL
    UNION ALL
    SELECT 'product', product_id, count(*) FROM product_info GROUP BY ALL
    UNION ALL
    SELECT 'user', user_id, count(*) FROM user_info GROUP BY ALL
)
SELECT dimension, ref_id, coalesce(matches, 0) AS match_count, count(*) AS action_rows,
       min(log_date) AS first_log_date, max(log_date) AS last_log_date
FROM used LEFT JOIN listed USING (dimension, ref_id)
WHERE ref_id IS NOT NULL AND match_count <> 1
GROUP BY ALL
