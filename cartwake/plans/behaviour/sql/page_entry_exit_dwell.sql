SELECT page_id, count(*) AS visit_count, count(*) FILTER (row_no = 1) AS entry_count,
       count(*) FILTER (next_time IS NULL) AS exit_count,
       count(*) FILTER (row_no = 1 AND next_time IS NULL) AS bounce_count,
       avg(gap) FILTER (gap <= 1800) AS mean_dwell, median(gap) FILTER (gap <= 1800) AS median_dwell
FROM (SELECT *, (epoch_us(next_time) - epoch_us(action_time)) / 1e6 AS gap FROM ($page_visits))
GROUP BY page_id
