SELECT DISTINCT action_id, category_id FROM ($category_occurrences) WHERE kind = 'order'
