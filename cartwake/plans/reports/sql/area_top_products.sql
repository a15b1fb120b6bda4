SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS rank_no
FROM ($area_product_clicks)
QUALIFY rank_no <= 3
