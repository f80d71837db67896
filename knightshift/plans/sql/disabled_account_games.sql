-- Games and results of closed accounts.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), s AS (SELECT site, event, opening, utc_date, utc_time, 'white' AS color, white AS player, black AS opponent, white_elo AS own_elo, black_elo AS opp_elo, white_title AS title, CASE result WHEN '1-0' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '0-1' THEN 'loss' END AS outcome FROM g UNION ALL SELECT site, event, opening, utc_date, utc_time, 'black', black, white, black_elo, white_elo, black_title, CASE result WHEN '0-1' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '1-0' THEN 'loss' END FROM g)
SELECT p.username, count(*) AS games, count(*) FILTER (WHERE outcome = 'win') AS wins, count(*) FILTER (WHERE outcome = 'loss') AS losses,
  count(*) FILTER (WHERE outcome = 'draw') AS draws, max(utc_date) AS last_game
FROM players p JOIN s ON s.player = p.username WHERE p.disabled GROUP BY 1
