WITH jumps AS (
    SELECT page_id AS from_page, lead(page_id) OVER ($session_order) AS to_page
    FROM user_visit_action
    WHERE session_id IS NOT NULL AND action_time IS NOT NULL
), visits AS (
    SELECT page_id AS from_page, count(*) AS visit_count FROM user_visit_action GROUP BY ALL
)
SELECT from_page, to_page, count(*) AS jump_count, visit_count, count(*) / visit_count AS rate
FROM jumps JOIN visits USING (from_page)
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page, visit_count
