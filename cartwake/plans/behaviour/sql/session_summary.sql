SELECT session_id, any_value(user_id ORDER BY action_time, action_id) AS user_id,
       min(action_time) AS started_at, max(action_time) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       first(page_id ORDER BY action_time, action_id) AS entry_page,
       last(page_id ORDER BY action_time, action_id) AS exit_page,
       count(*) AS action_count, $kind_counts,
       count(DISTINCT click_product_id) FILTER (click_product_id > -1) AS product_count
FROM ($session_rows)
GROUP BY session_id
