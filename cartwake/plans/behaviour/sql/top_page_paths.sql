WITH routes AS (
    SELECT session_id,
           page_id || '->' || lead(page_id, 1) OVER in_order
                   || '->' || lead(page_id, 2) OVER in_order
                   || '->' || lead(page_id, 3) OVER in_order AS route
    FROM ($page_visits)
    WHERE next_page_id IS DISTINCT FROM page_id
    WINDOW in_order AS ($session_order)
)
SELECT *, row_number() OVER (ORDER BY session_count DESC, occurrence_count DESC, route) AS rank_no
FROM (SELECT route, count(DISTINCT session_id) AS session_count, count(*) AS occurrence_count
      FROM routes WHERE route IS NOT NULL GROUP BY route)
QUALIFY rank_no <= 100
