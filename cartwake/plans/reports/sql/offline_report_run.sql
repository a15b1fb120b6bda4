-- The selected actions take the name of the log, so the four reports see nothing else.
WITH selected AS (
    SELECT * FROM user_visit_action
    WHERE action_id IN (SELECT action_id FROM ($actions_of_dates_and_ages))
), user_visit_action AS (
    SELECT * FROM selected
)
SELECT task_id, 'category_top10' AS report, category_id AS item, NULL::VARCHAR AS sub_item,
       click_count AS total, order_count || ',' || pay_count AS detail
FROM ($category_top10)
UNION ALL
SELECT task_id, 'category_top_sessions', category_id, session_id, click_count, NULL
FROM ($category_top_sessions)
UNION ALL
SELECT task_id, 'page_conversion_rate', flow, NULL, jump_count, rate_text
FROM ($page_conversion_rate)
UNION ALL
SELECT 'adhoc', 'area_top_products', area, product_name, click_count, city_remark
FROM ($area_top_products)
