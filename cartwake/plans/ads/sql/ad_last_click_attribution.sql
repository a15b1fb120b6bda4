SELECT o.*, record_id, ad_id, (epoch_us(action_time) - epoch_us(ts)) // 1000 AS lag_ms
FROM ($placed_orders) o
LEFT JOIN ($parsed_clicks) c
  ON c.user_id = o.user_id::VARCHAR AND ts BETWEEN action_time - INTERVAL 24 HOURS AND action_time
QUALIFY row_number() OVER (PARTITION BY action_id ORDER BY ts DESC, record_id) = 1
