WITH RECURSIVE clicks AS ($parsed_clicks),
bans AS (
    -- Everyone starts as if a ban had ended long ago.
    SELECT DISTINCT NULL::BIGINT AS record_id, user_id, NULL::VARCHAR AS ad_id,
           TIMESTAMP '0001-01-01' AS banned_at
    FROM clicks
    UNION ALL
    SELECT record_id, user_id, ad_id, arrived_at
    FROM (SELECT c.* FROM clicks c JOIN bans USING (user_id)
          WHERE arrived_at >= banned_at + INTERVAL 24 HOURS
          QUALIFY row_number() OVER (PARTITION BY user_id, click_day, c.ad_id
                                     ORDER BY arrived_at, c.record_id) = 100)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, record_id) = 1
)
SELECT b.*, (SELECT count(*) FROM clicks c
             WHERE c.user_id = b.user_id AND c.arrived_at < b.banned_at + INTERVAL 24 HOURS
               AND (c.arrived_at, c.record_id) > (b.banned_at, b.record_id)) AS dropped_count
FROM bans b
WHERE record_id IS NOT NULL
