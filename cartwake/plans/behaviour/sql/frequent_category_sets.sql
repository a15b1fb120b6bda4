WITH RECURSIVE items AS MATERIALIZED ($basket_items),
subsets AS (
    SELECT action_id, category_id AS categories, category_id AS largest, 1::BIGINT AS set_size
    FROM items
    UNION ALL
    SELECT action_id, categories || ',' || category_id, category_id, set_size + 1
    FROM subsets JOIN items USING (action_id)
    WHERE category_id > largest AND set_size < 4
)
SELECT categories, set_size, count(*) AS basket_count,
       count(*) / (SELECT count(DISTINCT action_id) FROM items) AS support
FROM subsets
WHERE set_size >= 2
GROUP BY categories, set_size
HAVING count(*) >= 3 AND count(*) * 500 >= (SELECT count(DISTINCT action_id) FROM items)
