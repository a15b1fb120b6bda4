-- One row per clicked, ordered or paid category.
SELECT * EXCLUDE (categories), unnest(categories) AS category_id,
       generate_subscripts(categories, 1)::BIGINT AS item_no
FROM ($actions_with_kind)
