SELECT action_id, user_id, session_id, action_time, kind, item_no, category_id
FROM ($category_occurrences)
