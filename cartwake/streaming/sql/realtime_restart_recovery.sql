SELECT user_id, click_day, ad_id,
       count(*) FILTER (arrived_at < '2019-03-18 12:00:00') AS count_at_stop,
       count(*) AS click_count, bool_or(offence_slot IS NOT NULL) AS is_banned
FROM ($accepted_clicks)
GROUP BY ALL
