WITH users AS (
    SELECT user_id, max(clicks) AS peak, sum(clicks) AS clicks,
           user_id IN (SELECT user_id FROM ad_blacklist) AS is_listed
    FROM (SELECT user_id, click_day, ad_id, count(*) AS clicks FROM ($parsed_clicks) GROUP BY ALL)
    GROUP BY user_id
)
SELECT threshold, count(user_id) AS user_count, count(*) FILTER (is_listed) AS listed_count,
       coalesce(sum(clicks), 0)::BIGINT AS click_count,
       coalesce(sum(clicks), 0) / (SELECT sum(clicks) FROM users) AS click_share
FROM (SELECT unnest([5, 10, 20, 50, 100, 200])::BIGINT AS threshold)
LEFT JOIN users ON peak >= threshold
GROUP BY threshold
