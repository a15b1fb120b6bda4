SELECT action_id, user_id, session_id, page_id, action_time, city_id, age, professional, gender
FROM ($utc_actions) JOIN user_info USING (user_id)
WHERE action_time::DATE BETWEEN '2019-03-20' AND '2019-03-24' AND age BETWEEN 20 AND 50
