-- Clicks and city shares per area and product name.
WITH per_city AS (
    SELECT area, product_name, coalesce(city_name, 'null') AS city, count(*) AS clicks
    FROM user_visit_action
    JOIN city_info USING (city_id)
    JOIN product_info ON product_id = click_product_id
    WHERE click_product_id > -1
    GROUP BY ALL
), placed AS (
    SELECT *, sum(clicks) OVER (PARTITION BY area, product_name) AS total,
           row_number() OVER (PARTITION BY area, product_name ORDER BY clicks DESC, city) AS place
    FROM per_city
)
SELECT area, product_name, sum(clicks)::BIGINT AS click_count, $city_remark AS city_remark
FROM placed
GROUP BY area, product_name
