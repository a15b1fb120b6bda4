array_to_string(list(city || printf('%.1f%%', clicks / total * 100) ORDER BY place)[:2], ',')
    || printf(',其他%.1f%%', coalesce(sum(clicks) FILTER (place > 2), 0) / sum(clicks) * 100)
