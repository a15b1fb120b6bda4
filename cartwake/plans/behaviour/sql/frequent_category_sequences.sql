WITH clicks AS (
    SELECT session_id, click_category_id AS category, row_number() OVER ($session_order) AS place
    FROM ($session_rows) WHERE kind = 'click'
), spans AS (
    SELECT session_id, category, min(place) AS first_place, max(place) AS last_place
    FROM clicks GROUP BY ALL
), pairs AS (
    SELECT session_id, a.category AS a, b.category AS b, min(b.place) AS place
    FROM spans a JOIN clicks b USING (session_id)
    WHERE b.place > a.first_place AND a.category <> b.category
    GROUP BY ALL
), contained AS (
    SELECT [a, b] AS categories FROM pairs
    UNION ALL
    SELECT [a, b, category] FROM pairs JOIN spans USING (session_id)
    WHERE last_place > place AND category NOT IN (a, b)
)
SELECT array_to_string(categories, '->') AS pattern, len(categories) AS pattern_length,
       count(*) AS session_count,
       count(*) / (SELECT count(DISTINCT session_id) FROM clicks) AS support
FROM contained
GROUP BY categories
HAVING count(*) >= 5 AND count(*) * 2000 >= (SELECT count(DISTINCT session_id) FROM clicks)
