-- The published trends of a relation named `clicks`.
SELECT ad_id, sum(total)::BIGINT AS click_count,
       '[' || string_agg(json_object(strftime(click_minute, '%H:%M'), total), ','
                         ORDER BY click_minute) || ']' AS trend
FROM (SELECT ad_id, click_minute, count(*) AS total FROM clicks GROUP BY ALL)
WHERE date_diff('minute', click_minute, (SELECT max(arrived_at) FROM ($utc_records)))
      BETWEEN 0 AND 59
GROUP BY ad_id
