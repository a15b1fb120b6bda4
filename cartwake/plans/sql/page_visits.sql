-- The distinct session rows that have a page, each with its number and its successor.
SELECT *, row_number() OVER in_order AS row_no, lead(page_id) OVER in_order AS next_page_id,
       lead(action_time) OVER in_order AS next_time
FROM ($session_rows)
WHERE page_id IS NOT NULL
WINDOW in_order AS ($session_order)
