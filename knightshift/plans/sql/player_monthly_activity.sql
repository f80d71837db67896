-- Per player and month: games, rated games, last rating.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), s AS (SELECT site, event, opening, utc_date, utc_time, 'white' AS color, white AS player, black AS opponent, white_elo AS own_elo, black_elo AS opp_elo, white_title AS title, CASE result WHEN '1-0' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '0-1' THEN 'loss' END AS outcome FROM g UNION ALL SELECT site, event, opening, utc_date, utc_time, 'black', black, white, black_elo, white_elo, black_title, CASE result WHEN '0-1' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '1-0' THEN 'loss' END FROM g), t AS (SELECT *, try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS ts FROM s)
SELECT player, left(utc_date, 7) AS month, count(*) AS games, count(*) FILTER (WHERE starts_with(event, 'Rated')) AS rated_games,
  arg_max_null(own_elo, (ts, site)) AS last_elo FROM t GROUP BY 1, 2
