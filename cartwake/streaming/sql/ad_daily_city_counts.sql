SELECT click_day, area, city, ad_id, concat_ws(':', click_day, area, city, ad_id) AS store_field,
       count(*) AS click_count
FROM ($parsed_clicks)
GROUP BY ALL
