WITH loads AS (
    SELECT user_id, ad_id, ts,
           count(*) OVER (PARTITION BY user_id, ad_id ORDER BY epoch_ms(ts)
                          RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW) AS load,
           count(*) OVER (PARTITION BY user_id, ad_id, click_day) AS in_day
    FROM ($parsed_clicks)
)
SELECT user_id, ad_id, min(ts) FILTER (load >= 100) AS first_reached_at, max(load) AS peak_count,
       max(in_day) >= 100 AS caught_by_day_rule
FROM loads
GROUP BY user_id, ad_id
HAVING peak_count >= 100
