-- Games per weekday and hour.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), t AS (SELECT try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS ts FROM g)
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS games FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
