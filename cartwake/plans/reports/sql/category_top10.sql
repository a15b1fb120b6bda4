SELECT 'adhoc' AS task_id, *, row_number() OVER (ORDER BY $leading_first) AS rank_no
FROM (SELECT category_id, $kind_counts FROM ($category_occurrences) GROUP BY ALL)
QUALIFY rank_no <= 10
