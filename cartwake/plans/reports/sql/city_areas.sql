SELECT city_id, min(area) AS area FROM city_info WHERE area IS NOT NULL GROUP BY city_id
