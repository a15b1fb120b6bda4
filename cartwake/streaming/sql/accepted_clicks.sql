-- The clicks of unlisted users up to the slot in which one of their counts reaches the limit.
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, click_day, ad_id ORDER BY slot) AS reached
    FROM (SELECT *, epoch_us(arrived_at) // 3000000 AS slot FROM ($parsed_clicks))
    WHERE user_id NOT IN (SELECT user_id FROM ad_blacklist)
)
SELECT *, min(slot) FILTER (reached >= 100) OVER (PARTITION BY user_id) AS offence_slot
FROM counted
QUALIFY offence_slot IS NULL OR slot <= offence_slot
