-- The action log with its times as UTC wall-clock values.
SELECT * REPLACE (make_timestamp(epoch_us(action_time)) AS action_time) FROM user_visit_action
