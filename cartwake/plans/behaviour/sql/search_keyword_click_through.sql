WITH followed AS (
    SELECT session_id, kind,
           trim(regexp_replace(lower(search_keyword), '[ \t]+', ' ', 'g'), ' ') AS keyword,
           lead(kind) OVER ($session_order) = 'click' AS is_clicked,
           bool_or(kind = 'order') OVER (
               $session_order ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS is_ordered
    FROM ($session_rows)
)
SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
       count(*) FILTER (is_clicked) AS clicked_count, count(*) FILTER (is_ordered) AS ordered_count,
       clicked_count / search_count AS click_rate
FROM followed
WHERE kind IS DISTINCT FROM 'click' AND keyword <> ''
GROUP BY keyword
