WITH RECURSIVE edges AS MATERIALIZED (
    SELECT product_id, next_product_id,
           count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS share
    FROM ($product_moves) GROUP BY product_id, next_product_id
), nodes AS MATERIALIZED (
    SELECT product_id, count(*) OVER () AS n
    FROM (SELECT product_id FROM edges UNION SELECT next_product_id FROM edges)
), scores AS (
    SELECT 0 AS iteration, product_id, 1 / n AS score FROM nodes
    UNION ALL
    (WITH flows AS (
        -- Products without a way out flow to a null product.
        SELECT iteration, next_product_id AS product_id, sum(score * coalesce(share, 1)) AS inflow
        FROM scores LEFT JOIN edges USING (product_id) WHERE iteration < 20 GROUP BY ALL
    ), stuck AS (
        SELECT iteration, sum(if(product_id IS NULL, inflow, 0)) AS stuck FROM flows GROUP BY ALL
    )
    SELECT s.iteration + 1, product_id, 0.15 / n + 0.85 * (coalesce(inflow, 0) + s.stuck / n)
    FROM nodes LEFT JOIN flows USING (product_id), stuck s)
)
SELECT product_id, score FROM scores WHERE iteration = 20
