WITH distinct_clicks AS (
    SELECT ts, click_day, area, city, user_id, ad_id, count(*) AS records
    FROM ($parsed_clicks) GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN user_id IN (SELECT user_id FROM ad_blacklist) THEN 'listed'
                   WHEN user_id IN (SELECT user_id FROM distinct_clicks
                                    GROUP BY user_id, click_day, ad_id HAVING count(*) >= 100)
                   THEN 'abusive' ELSE 'billable' END AS verdict
    FROM distinct_clicks
)
SELECT click_day, ad_id, sum(records)::BIGINT AS click_count,
       sum(records - 1)::BIGINT AS repeat_count,
       count(*) FILTER (verdict = 'listed') AS blacklisted_count,
       count(*) FILTER (verdict = 'abusive') AS abusive_count,
       count(*) FILTER (verdict = 'billable') AS billable_count
FROM judged
GROUP BY click_day, ad_id
