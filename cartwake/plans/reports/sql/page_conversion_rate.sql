SELECT 'adhoc' AS task_id, from_page || '->' || to_page AS flow, jump_count, visit_count, rate,
       printf('%.2f%%', rate * 100) AS rate_text
FROM ($page_transition_matrix)
WHERE from_page BETWEEN 1 AND 6 AND to_page = from_page + 1
