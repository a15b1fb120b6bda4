WITH actions AS ($session_rows)
SELECT action_id, session_id, user_id, action_time, order_category_ids
FROM actions o
WHERE kind = 'order' AND NOT EXISTS (
    SELECT * FROM actions p
    WHERE p.kind = 'pay' AND p.session_id = o.session_id
      AND p.pay_category_ids = o.order_category_ids
      AND p.action_time BETWEEN o.action_time AND o.action_time + INTERVAL 30 MINUTES)
