SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_pay_day) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY pay_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY item_count) - 1) // count(*) OVER () AS volume_score
FROM (SELECT user_id, max(action_time)::DATE AS last_pay_day, count(*) AS pay_count,
             sum(len(categories))::BIGINT AS item_count
      FROM (SELECT DISTINCT * FROM ($actions_with_kind))
      WHERE kind = 'pay' AND user_id IS NOT NULL AND action_time IS NOT NULL
      GROUP BY user_id)
