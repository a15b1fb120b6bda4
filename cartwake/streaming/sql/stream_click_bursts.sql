WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 60 SECONDS AS is_start
    FROM ($plausible_clicks)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY ts) AS burst_no
    FROM marked
)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS click_count,
       count(DISTINCT ad_id) AS ad_count
FROM numbered
GROUP BY user_id, burst_no
HAVING click_count >= 10
