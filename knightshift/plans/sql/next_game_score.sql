-- One window over each player's whole history.
WITH one AS (SELECT DISTINCT ON (site) *, strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS start FROM games),
side AS (
    SELECT white AS player, site, start, white_elo AS own, black_elo AS other, CASE result WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 ELSE 0.5 END::DOUBLE AS score
    FROM one WHERE result IN ('1-0', '0-1', '1/2-1/2') AND white <> black
    UNION ALL
    SELECT black, site, start, black_elo, white_elo, CASE result WHEN '0-1' THEN 1.0 WHEN '1-0' THEN 0.0 ELSE 0.5 END::DOUBLE
    FROM one WHERE result IN ('1-0', '0-1', '1/2-1/2') AND white <> black
),
follow AS (SELECT *, lag(score) OVER w AS before, lag(start) OVER w AS earlier FROM side WINDOW w AS (PARTITION BY player ORDER BY start, site))
SELECT CASE before WHEN 1 THEN 'win' WHEN 0 THEN 'loss' ELSE 'draw' END AS previous, count(*) AS games, avg(score) AS score,
       avg(1 / (1 + pow(10, (other - own) / 400))) AS expected
FROM follow WHERE start - earlier <= INTERVAL 30 MINUTE AND own IS NOT NULL AND other IS NOT NULL GROUP BY ALL
