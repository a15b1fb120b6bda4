SELECT action_time::DATE AS action_day, page_id || '->' || (page_id + 1) AS flow,
       count(*) AS visit_count, count(*) FILTER (next_page_id = page_id + 1) AS jump_count,
       jump_count / visit_count AS rate
FROM ($page_visits)
WHERE page_id BETWEEN 1 AND 6
GROUP BY 1, 2
