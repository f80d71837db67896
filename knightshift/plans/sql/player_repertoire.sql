-- Per player, colour and opening: games and score.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), s AS (SELECT site, event, opening, utc_date, utc_time, 'white' AS color, white AS player, black AS opponent, white_elo AS own_elo, black_elo AS opp_elo, white_title AS title, CASE result WHEN '1-0' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '0-1' THEN 'loss' END AS outcome FROM g UNION ALL SELECT site, event, opening, utc_date, utc_time, 'black', black, white, black_elo, white_elo, black_title, CASE result WHEN '0-1' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '1-0' THEN 'loss' END FROM g), c AS (SELECT player, color, opening, count(*) AS games, count(*) FILTER (WHERE outcome = 'win') AS w,
  count(*) FILTER (WHERE outcome = 'draw') AS d, count(*) FILTER (WHERE outcome = 'loss') AS l FROM s WHERE opening IS NOT NULL GROUP BY 1, 2, 3)
SELECT player, color, opening, games, CASE WHEN w + d + l > 0 THEN (w + d / 2.0) / (w + d + l) END AS score FROM c
