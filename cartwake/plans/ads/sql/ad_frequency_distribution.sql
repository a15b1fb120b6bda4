SELECT *,
       sum(user_count) OVER (PARTITION BY ad_id ORDER BY frequency DESC)::BIGINT AS users_at_least,
       users_at_least / sum(user_count) OVER (PARTITION BY ad_id) AS reach_share
FROM (SELECT ad_id, frequency, count(*) AS user_count
      FROM (SELECT ad_id, user_id, count(*) AS frequency FROM ($parsed_clicks)
            WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist) GROUP BY ALL)
      GROUP BY ALL)
