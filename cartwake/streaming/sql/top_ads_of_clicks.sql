-- The published ranking of a relation named `clicks`.
SELECT click_day, area, 'area:ads:top3:' || click_day AS store_key,
       '[' || string_agg(json_object(ad_id, total), ',' ORDER BY place) || ']' AS top_ads
FROM (SELECT click_day, area, ad_id, count(*) AS total,
             row_number() OVER (PARTITION BY click_day, area ORDER BY count(*) DESC, ad_id) AS place
      FROM clicks GROUP BY click_day, area, ad_id)
WHERE place <= 3
GROUP BY click_day, area
