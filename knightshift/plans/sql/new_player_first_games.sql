-- First ten games of recent accounts.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), s AS (SELECT site, event, opening, utc_date, utc_time, 'white' AS color, white AS player, black AS opponent, white_elo AS own_elo, black_elo AS opp_elo, white_title AS title, CASE result WHEN '1-0' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '0-1' THEN 'loss' END AS outcome FROM g UNION ALL SELECT site, event, opening, utc_date, utc_time, 'black', black, white, black_elo, white_elo, black_title, CASE result WHEN '0-1' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '1-0' THEN 'loss' END FROM g), r AS (SELECT s.*, row_number() OVER (PARTITION BY player ORDER BY try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') NULLS FIRST, site) AS n,
  CASE outcome WHEN 'win' THEN 1.0 WHEN 'draw' THEN 0.5 WHEN 'loss' THEN 0.0 END AS score FROM s),
k AS (SELECT r.* FROM r JOIN players p ON p.username = r.player WHERE p.created_at >= TIMESTAMPTZ '2023-10-01 00:00:00+00' AND n <= 10)
SELECT CAST(x AS INTEGER) AS game_number, count(k.player) AS players, avg(k.score) AS score FROM range(1, 11) t(x) LEFT JOIN k ON k.n = x GROUP BY 1
