WITH judged AS (
    SELECT *, arrived_at >= click_day + INTERVAL 2 DAYS AS is_late FROM ($accepted_clicks)
),
dated (store_key, field, latest_day, late_count) AS (
    SELECT 'user:day:adsclick', concat_ws(':', user_id, click_day, ad_id),
           max(click_day), count(*) FILTER (is_late)
    FROM judged GROUP BY 2
    UNION ALL
    SELECT 'day:area:city:adsCount', concat_ws(':', click_day, area, city, ad_id),
           max(click_day), count(*) FILTER (is_late)
    FROM judged GROUP BY 2
    UNION ALL
    SELECT DISTINCT 'area:ads:top3:' || click_day, area, click_day, NULL FROM judged
)
SELECT store_key, field, value,
       CASE WHEN latest_day + INTERVAL 2 DAYS <= (SELECT max(arrived_at) FROM ($utc_records))
            THEN 'archive' ELSE 'store' END AS place,
       late_count
FROM ($realtime_app_run) LEFT JOIN dated USING (store_key, field)
