SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY $leading_first) AS rank_no
FROM (SELECT task_id, category_id, $kind_counts
      FROM (SELECT task_id, kind, unnest(categories) AS category_id FROM ($task_actions))
      GROUP BY ALL)
QUALIFY rank_no <= 10
