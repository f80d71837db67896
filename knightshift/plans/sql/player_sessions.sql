-- Playing sessions: each side is one appearance; a new session starts after a gap of more than 30 minutes.
WITH g AS (
    SELECT DISTINCT ON (site) site, white, black, utc_date, utc_time FROM games
),
appearances AS (
    SELECT white AS player, try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS start FROM g
    UNION ALL
    SELECT black AS player, try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS start FROM g
),
flagged AS (
    SELECT player, start,
           CASE WHEN lag(start) OVER (PARTITION BY player ORDER BY start) IS NULL
                  OR start - lag(start) OVER (PARTITION BY player ORDER BY start) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS new_session
    FROM appearances
    WHERE start IS NOT NULL AND player IS NOT NULL
),
numbered AS (
    SELECT player, start,
           sum(new_session) OVER (PARTITION BY player ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT player, min(start) AS session_start, max(start) AS last_start, count(*) AS games
FROM numbered
GROUP BY player, session
