WITH clicks AS ($accepted_clicks)
SELECT 'blacklist' AS store_key, user_id AS field, NULL::VARCHAR AS value
FROM (SELECT user_id FROM ad_blacklist
      UNION SELECT user_id FROM clicks WHERE offence_slot IS NOT NULL)
UNION ALL
SELECT 'user:day:adsclick', concat_ws(':', user_id, click_day, ad_id), count(*)::VARCHAR
FROM clicks GROUP BY 2
UNION ALL
SELECT 'day:area:city:adsCount', concat_ws(':', click_day, area, city, ad_id), count(*)::VARCHAR
FROM clicks GROUP BY 2
UNION ALL
SELECT store_key, area, top_ads FROM ($top_ads_of_clicks)
UNION ALL
SELECT 'last_hour_ads_click', ad_id, trend FROM ($trends_of_clicks)
