-- Sums, over ever more steps, the chance of ordering after exactly that many.
WITH RECURSIVE outcomes AS (
    SELECT page_id, next_page_id, kind IS NOT DISTINCT FROM 'order' AS is_order
    FROM ($page_visits)
    QUALIFY row_no <= coalesce(min(row_no) FILTER (is_order) OVER (PARTITION BY session_id), row_no)
), pages AS (
    SELECT page_id, count(*) AS visit_count, avg(is_order::INT) AS chance FROM outcomes GROUP BY ALL
), steps AS MATERIALIZED (
    SELECT page_id, next_page_id, count(*) / any_value(visit_count) AS share
    FROM outcomes JOIN pages USING (page_id) WHERE NOT is_order GROUP BY ALL
), gains AS (
    SELECT page_id, chance FROM pages
    UNION ALL
    SELECT s.page_id, sum(share * chance) AS gain
    FROM steps s JOIN gains g ON g.page_id = s.next_page_id
    GROUP BY s.page_id HAVING gain > 1e-18
)
SELECT page_id, visit_count, sum(gains.chance) AS order_probability
FROM pages JOIN gains USING (page_id)
GROUP BY ALL
