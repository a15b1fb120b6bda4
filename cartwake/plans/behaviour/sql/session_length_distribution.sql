WITH sessions AS ($session_summary),
banded AS (
    SELECT 'seconds' AS measure,
           list_max([b FOR b IN [0, 10, 30, 60, 180, 600, 1800] IF b <= duration_seconds]) AS band
    FROM sessions
    UNION ALL
    SELECT 'actions', list_max([b FOR b IN [1, 2, 4, 7, 10, 30, 60] IF b <= action_count])
    FROM sessions
)
SELECT measure, band::BIGINT AS band_start, count(*) AS session_count,
       count(*) / (SELECT count(*) FROM sessions) AS session_share
FROM banded
GROUP BY measure, band
