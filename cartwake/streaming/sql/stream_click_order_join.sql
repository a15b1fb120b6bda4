SELECT record_id, action_id, o.user_id, ad_id,
       (epoch_us(action_time) - epoch_us(ts)) // 1000 AS lag_ms
FROM ($plausible_clicks) c
JOIN (SELECT DISTINCT * FROM ($actions_with_kind)) o ON c.user_id = o.user_id::VARCHAR
WHERE kind = 'order' AND action_time::DATE = log_date
  AND action_time BETWEEN ts AND ts + INTERVAL 60 MINUTES
