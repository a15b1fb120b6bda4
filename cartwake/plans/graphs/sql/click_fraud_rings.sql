WITH RECURSIVE seats AS (
    SELECT DISTINCT user_id, ad_id, city, epoch_ms(ts) // 1000 AS second FROM ($parsed_clicks)
), links AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other
    FROM seats a JOIN seats b USING (ad_id, city, second)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL HAVING count(*) >= 3
), connected AS (
    SELECT user_id, other FROM links
    UNION
    SELECT c.user_id, l.other FROM connected c JOIN links l ON l.user_id = c.other
)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size,
       count(*) FILTER (other IN (SELECT user_id FROM ad_blacklist)) AS listed_count
FROM connected
GROUP BY user_id
