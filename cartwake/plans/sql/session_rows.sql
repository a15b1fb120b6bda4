-- The distinct actions that belong to a session.
SELECT DISTINCT * FROM ($actions_with_kind)
WHERE session_id IS NOT NULL AND action_time IS NOT NULL
