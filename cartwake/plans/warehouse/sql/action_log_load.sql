SELECT action_day, status, count(*) AS row_count
FROM (SELECT action_time::DATE AS action_day,
             CASE WHEN row_number() OVER (PARTITION BY action_id) > 1 THEN 'repeat'
                  WHEN coalesce(session_id, '') = '' THEN 'no_session'
                  WHEN action_time IS NULL THEN 'no_time'
                  WHEN page_id IS NULL THEN 'no_page'
                  WHEN action_day NOT BETWEEN log_date - 7 AND log_date THEN 'bad_clock'
                  ELSE 'loaded' END AS status
      FROM ($utc_actions))
GROUP BY ALL
