SELECT ad_id, strftime(ts, '%H:%M') AS minute_label, count(*) AS click_count
FROM ($parsed_clicks)
WHERE arrived_at > (SELECT max(arrived_at) FROM ($utc_records)) - INTERVAL 60 MINUTES
GROUP BY ALL
