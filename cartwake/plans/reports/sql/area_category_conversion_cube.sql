WITH located AS (
    SELECT coalesce(area, 'unknown') AS area, category_id, kind
    FROM ($category_occurrences) LEFT JOIN ($city_areas) USING (city_id)
)
SELECT ['area_category', 'area', 'category', 'total'][grouping(area, category_id) + 1] AS grain,
       area, category_id, $kind_counts,
       order_count / nullif(click_count, 0) AS order_rate,
       pay_count / nullif(order_count, 0) AS pay_rate
FROM located
GROUP BY CUBE (area, category_id)
HAVING count(*) > 0
