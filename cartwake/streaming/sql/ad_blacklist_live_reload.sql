SELECT click_day, ad_id, count(*) FILTER (NOT is_dropped) AS kept_count,
       count(*) FILTER (is_dropped) AS dropped_count
FROM (SELECT *, arrived_at >= '2019-03-18'
                AND user_id IN (SELECT user_id FROM ad_blacklist) AS is_dropped
      FROM ($parsed_clicks))
GROUP BY ALL
