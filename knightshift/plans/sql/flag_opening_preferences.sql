-- Most chosen opening per flag.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), s AS (SELECT site, event, opening, utc_date, utc_time, 'white' AS color, white AS player, black AS opponent, white_elo AS own_elo, black_elo AS opp_elo, white_title AS title, CASE result WHEN '1-0' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '0-1' THEN 'loss' END AS outcome FROM g UNION ALL SELECT site, event, opening, utc_date, utc_time, 'black', black, white, black_elo, white_elo, black_title, CASE result WHEN '0-1' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '1-0' THEN 'loss' END FROM g), c AS (SELECT p.flag, s.opening, count(*) AS n FROM s JOIN players p ON s.player = p.username WHERE p.flag IS NOT NULL AND s.opening IS NOT NULL GROUP BY 1, 2)
SELECT flag, CAST(sum(n) AS BIGINT) AS appearances, arg_min(opening, (-n, opening)) AS top_opening, max(n) AS top_count FROM c GROUP BY flag
