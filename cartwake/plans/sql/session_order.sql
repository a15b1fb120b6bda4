PARTITION BY session_id ORDER BY action_time, action_id
