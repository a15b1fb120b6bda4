WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY category_id) AS holding,
           count(DISTINCT action_id) OVER () AS baskets
    FROM ($basket_items)
)
SELECT a.category_id, b.category_id AS other_category_id, count(*) AS pair_count,
       count(*) / a.holding AS confidence, confidence / (b.holding / b.baskets) AS lift
FROM items a JOIN items b ON a.action_id = b.action_id AND a.category_id <> b.category_id
GROUP BY a.category_id, b.category_id, a.holding, b.holding, b.baskets
HAVING pair_count >= 3
