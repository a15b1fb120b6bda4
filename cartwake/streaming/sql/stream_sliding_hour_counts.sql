SELECT ad_id, window_start, window_start + INTERVAL 60 MINUTES AS window_end,
       count(*) AS click_count
FROM (SELECT ad_id, time_bucket(INTERVAL 10 MINUTES, ts)
                    - to_minutes(unnest([0, 10, 20, 30, 40, 50])) AS window_start
      FROM ($plausible_clicks))
GROUP BY ALL
