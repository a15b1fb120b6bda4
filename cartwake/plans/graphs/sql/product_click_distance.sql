WITH RECURSIVE products AS (
    SELECT click_product_id AS product_id, count(*) AS clicks
    FROM ($session_rows) WHERE click_product_id > -1 GROUP BY ALL
), links AS MATERIALIZED (
    SELECT product_id, next_product_id FROM ($product_moves)
    GROUP BY ALL HAVING count(DISTINCT session_id) >= 2
), reached(product_id, hops, via_product_id) USING KEY (product_id) AS (
    (SELECT product_id, 0::BIGINT, NULL::BIGINT FROM products
     ORDER BY clicks DESC, product_id LIMIT 1)
    UNION ALL
    SELECT next_product_id, hops + 1, min(product_id)
    FROM reached JOIN links USING (product_id)
    WHERE next_product_id NOT IN (SELECT product_id FROM recurring.reached)
    GROUP BY ALL
)
SELECT product_id, hops, via_product_id FROM products LEFT JOIN reached USING (product_id)
