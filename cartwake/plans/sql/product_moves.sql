-- Each time that a session goes from one product straight to a different one.
SELECT session_id, click_product_id AS product_id,
       lead(click_product_id) OVER ($session_order) AS next_product_id
FROM ($session_rows)
WHERE click_product_id > -1
QUALIFY next_product_id <> product_id
