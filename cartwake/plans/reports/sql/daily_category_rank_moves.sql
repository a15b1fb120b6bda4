WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY action_day ORDER BY $leading_first) AS rank_no
    FROM (SELECT action_time::DATE AS action_day, category_id, $kind_counts
          FROM ($category_occurrences) WHERE action_time IS NOT NULL GROUP BY ALL)
)
SELECT r.action_day, r.category_id, r.rank_no, r.click_count, r.order_count, r.pay_count,
       p.rank_no AS previous_rank, p.rank_no - r.rank_no AS places_gained
FROM ranked r
LEFT JOIN ranked p ON p.category_id = r.category_id AND p.action_day = r.action_day - 1
WHERE r.rank_no <= 10
