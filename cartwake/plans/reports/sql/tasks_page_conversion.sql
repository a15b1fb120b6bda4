WITH visits AS (
    SELECT task_id, page_id::VARCHAR AS from_page,
           CASE WHEN session_id IS NOT NULL THEN lead(page_id::VARCHAR) OVER (
               PARTITION BY task_id, session_id ORDER BY action_time, action_id) END AS next_page
    FROM ($task_actions)
), steps AS (
    SELECT DISTINCT task_id, unnest(pages[:-2]) AS from_page, unnest(pages[2:]) AS to_page
    FROM (SELECT task_id, string_split(target_page_flow, ',') AS pages FROM analysis_task)
)
SELECT task_id, from_page || '->' || to_page AS flow,
       count(*) FILTER (next_page = to_page) AS jump_count, count(*) AS visit_count,
       jump_count / visit_count AS rate
FROM steps JOIN visits USING (task_id, from_page)
GROUP BY task_id, from_page, to_page
HAVING jump_count > 0
