WITH robots AS (
    SELECT session_id, true AS is_robot FROM user_visit_action
    GROUP BY session_id HAVING count(DISTINCT action_id) >= 500
), marked AS (
    SELECT category_id, kind, is_robot
    FROM ($category_occurrences) LEFT JOIN robots USING (session_id)
), reported AS (
    SELECT *, row_number() OVER (ORDER BY $leading_first) AS place
    FROM (SELECT category_id, $kind_counts,
                 count(is_robot) FILTER (kind = 'click') AS robot_clicks
          FROM marked GROUP BY ALL)
), human AS (
    SELECT category_id, row_number() OVER (ORDER BY $leading_first) AS human_place
    FROM (SELECT category_id, $kind_counts FROM marked WHERE is_robot IS NULL GROUP BY ALL)
)
SELECT category_id, if(place <= 10, place, NULL) AS rank_no,
       if(human_place <= 10, human_place, NULL) AS human_rank_no,
       click_count, robot_clicks / nullif(click_count, 0) AS robot_share
FROM reported LEFT JOIN human USING (category_id)
WHERE place <= 10 OR human_place <= 10
