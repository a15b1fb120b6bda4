-- Every action with its kind and the categories that it clicks, orders or pays for.
SELECT *,
       CASE WHEN click_category_id <> -1 THEN 'click'
            WHEN order_category_ids IS NOT NULL THEN 'order'
            WHEN pay_category_ids IS NOT NULL THEN 'pay' END AS kind,
       list_filter(string_split(CASE kind WHEN 'click' THEN click_category_id::VARCHAR
                                          WHEN 'order' THEN order_category_ids
                                          ELSE pay_category_ids END, ','),
                   lambda element: element <> '') AS categories
FROM ($utc_actions)
