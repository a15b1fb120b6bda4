WITH segmented AS (
    SELECT category_id, kind, unnest(['age', 'gender', 'professional']) AS dimension,
           unnest([CASE WHEN age BETWEEN 0 AND 59
                        THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END,
                   CASE WHEN gender IN (0, 1) THEN gender::VARCHAR END,
                   professional]) AS segment
    FROM ($category_occurrences) LEFT JOIN user_info USING (user_id)
)
SELECT dimension, segment, category_id,
       row_number() OVER (PARTITION BY dimension, segment ORDER BY $leading_first) AS rank_no,
       click_count, order_count, pay_count
FROM (SELECT dimension, segment, category_id, $kind_counts FROM segmented GROUP BY ALL)
QUALIFY rank_no <= 10
