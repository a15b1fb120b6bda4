-- Every action once for each task that selects it.
WITH tasks AS (
    SELECT * REPLACE (
        regexp_extract_all(coalesce(professionals, ''), '[^,]+') AS professionals,
        regexp_extract_all(coalesce(cities, ''), '[^,]+') AS cities,
        regexp_extract_all(coalesce(keywords, ''), '[^,]+') AS keywords,
        regexp_extract_all(coalesce(category_ids, ''), '[^,]+') AS category_ids)
    FROM analysis_task
)
SELECT t.task_id, a.*
FROM ($actions_with_kind) a
LEFT JOIN user_info u USING (user_id)
JOIN tasks t ON a.action_time::DATE BETWEEN t.start_date AND t.end_date
WHERE (t.start_age IS NULL OR u.age >= t.start_age)
  AND (t.end_age IS NULL OR u.age <= t.end_age)
  AND (t.gender IS NULL OR u.gender = t.gender)
  AND (t.professionals = [] OR list_contains(t.professionals, u.professional))
  AND (t.cities = [] OR list_contains(t.cities, a.city_id::VARCHAR))
  AND (t.keywords = [] OR list_contains(t.keywords, a.search_keyword))
  AND (t.category_ids = [] OR list_has_any(t.category_ids, string_split(
      concat_ws(',', nullif(click_category_id, -1), order_category_ids, pay_category_ids), ',')))
