SELECT m.product_id, next_product_id, product_name AS next_product_name, session_count,
       row_number() OVER (PARTITION BY m.product_id
                          ORDER BY session_count DESC, next_product_id) AS rank_no
FROM (SELECT product_id, next_product_id, count(DISTINCT session_id) AS session_count
      FROM ($product_moves) GROUP BY ALL) m
LEFT JOIN product_info p ON p.product_id = next_product_id
QUALIFY rank_no <= 5
