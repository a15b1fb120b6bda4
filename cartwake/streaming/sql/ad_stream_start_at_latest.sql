SELECT click_day, ad_id, count(*) AS click_count
FROM ($parsed_clicks)
WHERE arrived_at >= '2019-03-11'
GROUP BY ALL
