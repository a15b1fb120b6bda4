SELECT 'adhoc' AS task_id, category_id, session_id, count(*) AS click_count,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id) AS rank_no
FROM ($category_occurrences)
WHERE kind = 'click' AND session_id IS NOT NULL
  AND category_id IN (SELECT category_id FROM ($category_top10))
GROUP BY category_id, session_id
QUALIFY rank_no <= 10
