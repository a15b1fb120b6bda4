SELECT action_hour, row_number() OVER (PARTITION BY action_hour ORDER BY $leading_first) AS rank_no,
       category_id, click_count, order_count, pay_count
FROM (SELECT date_trunc('hour', action_time) AS action_hour, category_id, $kind_counts
      FROM ($category_occurrences) WHERE action_time IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 3
