-- Follows the walks of one chain per removed ad, and of one with nothing removed. The built-in
-- states contain a comma, which no ad can.
WITH RECURSIVE first_orders AS (
    SELECT user_id::VARCHAR AS user_id, min(action_time) AS ordered_at
    FROM ($placed_orders) GROUP BY ALL
), journeys AS MATERIALIZED (
    SELECT user_id, ad_id, row_number() OVER in_order AS click_no,
           lead(ad_id, 1, if(ordered_at IS NULL, ',lost', ',won')) OVER in_order AS next_state
    FROM ($parsed_clicks) LEFT JOIN first_orders USING (user_id)
    WHERE ordered_at IS NULL OR ts <= ordered_at
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, record_id)
), steps AS MATERIALIZED (
    SELECT state, next_state, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
    FROM (SELECT ad_id AS state, next_state FROM journeys
          UNION ALL SELECT ',start', ad_id FROM journeys WHERE click_no = 1)
    GROUP BY state, next_state
), walks AS (
    SELECT ad_id AS removed, ',start' AS state, 1::DOUBLE AS chance
    FROM (SELECT ad_id FROM journeys UNION SELECT ',none')
    UNION ALL
    SELECT removed, next_state, sum(chance * share) AS onward
    FROM walks JOIN steps USING (state)
    WHERE next_state <> removed
    GROUP BY ALL HAVING onward > 1e-17
), won AS (
    SELECT removed AS ad_id, sum(if(state = ',won', chance, 0)) AS chance FROM walks GROUP BY ALL
)
SELECT ad_id, count(DISTINCT user_id) AS journey_count,
       1 - chance / (SELECT nullif(chance, 0) FROM won WHERE ad_id = ',none') AS removal_effect
FROM journeys JOIN won USING (ad_id)
GROUP BY ad_id, chance
