SELECT record_id, arrived_at, value,
       CASE WHEN coalesce(value, '') = '' THEN 'empty'
            WHEN len(f) < 5 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,13}') THEN 'bad_time'
            WHEN f[5] = '' THEN 'no_ad' END AS reason
FROM (SELECT *, string_split(value, ',') AS f FROM ($utc_records))
WHERE reason IS NOT NULL
