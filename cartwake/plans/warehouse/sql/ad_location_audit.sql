SELECT area, city,
       CASE WHEN EXISTS (FROM city_info i WHERE i.city_name = c.city AND i.area = c.area) THEN 'ok'
            WHEN EXISTS (FROM city_info i WHERE i.city_name = c.city) THEN 'wrong_area'
            ELSE 'unknown_city' END AS status,
       count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM ($parsed_clicks) c
GROUP BY area, city
