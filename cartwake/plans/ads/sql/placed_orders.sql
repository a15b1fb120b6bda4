SELECT DISTINCT action_id, user_id, action_time FROM ($actions_with_kind)
WHERE kind = 'order' AND user_id IS NOT NULL AND action_time IS NOT NULL
