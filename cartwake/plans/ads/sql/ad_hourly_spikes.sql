WITH hours AS (
    SELECT ad_id, click_hour, sum(clicks)::BIGINT AS click_count, count(*) AS user_count,
           max(clicks) / sum(clicks) AS top_user_share
    FROM (SELECT ad_id, date_trunc('hour', ts) AS click_hour, user_id, count(*) AS clicks
          FROM ($parsed_clicks) GROUP BY ALL)
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(e.click_count), 0) FROM hours e
               WHERE e.ad_id = h.ad_id AND e.click_hour < h.click_hour
                 AND e.click_hour >= h.click_hour - INTERVAL 24 HOURS) AS earlier
    FROM hours h
    WHERE click_count >= 20
)
SELECT ad_id, click_hour, click_count, earlier / 24 AS baseline, user_count, top_user_share
FROM compared
WHERE click_count * 24 >= earlier * 5
