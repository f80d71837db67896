-- Sides per speed and rating bin.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), s AS (SELECT site, event, opening, utc_date, utc_time, 'white' AS color, white AS player, black AS opponent, white_elo AS own_elo, black_elo AS opp_elo, white_title AS title, CASE result WHEN '1-0' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '0-1' THEN 'loss' END AS outcome FROM g UNION ALL SELECT site, event, opening, utc_date, utc_time, 'black', black, white, black_elo, white_elo, black_title, CASE result WHEN '0-1' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '1-0' THEN 'loss' END FROM g)
SELECT CASE WHEN len(string_split(event, ' ')) >= 2 THEN string_split(event, ' ')[2] END AS kind, CAST(floor(own_elo / 100) * 100 AS BIGINT) AS bin, count(*) AS sides FROM s WHERE own_elo IS NOT NULL GROUP BY 1, 2
