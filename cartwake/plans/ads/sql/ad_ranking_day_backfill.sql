WITH editions AS (
    SELECT *, if(click_day BETWEEN '2019-03-20' AND '2019-03-24', 'backfill', 'first') AS edition
    FROM ($parsed_clicks)
)
SELECT click_day, area,
       row_number() OVER (PARTITION BY click_day, area ORDER BY count(*) DESC, ad_id) AS rank_no,
       ad_id, count(*) AS click_count, edition
FROM editions
WHERE edition = 'first' OR user_id NOT IN (SELECT user_id FROM ad_blacklist)
GROUP BY click_day, area, ad_id, edition
QUALIFY rank_no <= 3
