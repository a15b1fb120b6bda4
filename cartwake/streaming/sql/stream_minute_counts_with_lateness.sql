SELECT area, click_minute,
       count(*) FILTER (arrived_at < click_minute + INTERVAL 11 MINUTES) AS on_time_count,
       count(*) FILTER (arrived_at >= click_minute + INTERVAL 11 MINUTES) AS late_count
FROM ($parsed_clicks)
GROUP BY area, click_minute
