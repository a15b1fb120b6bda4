SELECT user_id, bool_or(was_stored) AS was_stored, min(click_day) AS first_offence_day
FROM (SELECT user_id, false AS was_stored, click_day FROM ($parsed_clicks)
      GROUP BY user_id, click_day, ad_id HAVING count(*) >= 100
      UNION ALL
      SELECT user_id, true, NULL FROM ad_blacklist)
GROUP BY user_id
