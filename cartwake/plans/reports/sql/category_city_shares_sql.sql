WITH per_city AS (
    SELECT click_category_id AS category_id, coalesce(city_name, 'null') AS city, count(*) AS clicks
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_category_id <> -1
    GROUP BY ALL
), placed AS (
    SELECT *, sum(clicks) OVER (PARTITION BY category_id) AS total,
           row_number() OVER (PARTITION BY category_id ORDER BY clicks DESC, city) AS place
    FROM per_city
)
SELECT category_id, sum(clicks)::BIGINT AS click_count, $city_remark AS city_remark
FROM placed
GROUP BY category_id
