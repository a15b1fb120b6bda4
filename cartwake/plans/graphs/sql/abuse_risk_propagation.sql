WITH RECURSIVE clicks AS MATERIALIZED (
    SELECT user_id, ad_id, city, user_id IN (SELECT user_id FROM ad_blacklist) AS is_listed
    FROM ($parsed_clicks)
), risks AS (
    SELECT 0 AS iteration, user_id, is_listed, count(*) AS click_count, is_listed::DOUBLE AS risk
    FROM clicks GROUP BY ALL
    UNION ALL
    SELECT iteration + 1, user_id, is_listed, count(*), if(is_listed, 1, avg(placement_risk))
    FROM (SELECT *, avg(risk) OVER (PARTITION BY ad_id, city) AS placement_risk
          FROM clicks JOIN risks USING (user_id, is_listed) WHERE iteration < 10)
    GROUP BY iteration, user_id, is_listed
)
SELECT * EXCLUDE (iteration) FROM risks WHERE iteration = 10
