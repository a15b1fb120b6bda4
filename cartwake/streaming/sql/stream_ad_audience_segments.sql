SELECT ad_id, CASE WHEN age BETWEEN 0 AND 59 THEN age // 10 * 10 END AS age_band,
       CASE WHEN u.gender IN (0, 1) THEN u.gender END AS gender, count(*) AS click_count
FROM ($parsed_clicks) c LEFT JOIN user_info u ON c.user_id = u.user_id::VARCHAR
GROUP BY 1, 2, 3
