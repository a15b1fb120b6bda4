-- The records of the ad log that are clicks.
SELECT record_id, arrived_at, ts, ts::DATE AS click_day, date_trunc('minute', ts) AS click_minute,
       f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id
FROM (SELECT *, string_split(value, ',') AS f,
             CASE WHEN regexp_full_match(f[1], '[0-9]{1,13}')
                  THEN make_timestamp(f[1]::BIGINT * 1000) END AS ts
      FROM ($utc_records))
WHERE ts IS NOT NULL AND f[5] <> ''
