-- Each favourite by its own ranking.
WITH one AS (SELECT DISTINCT ON (site) * FROM games),
side AS (
    SELECT white AS player, black AS opponent, black_elo AS rating, site, opening, utc_date, (len(notations) + 1) // 2 AS moves,
           CASE result WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 WHEN '1/2-1/2' THEN 0.5 END::DOUBLE AS score
    FROM one WHERE utc_date[1:4] = '2024' AND white <> black
    UNION ALL
    SELECT black, white, white_elo, site, opening, utc_date, len(notations) // 2,
           CASE result WHEN '0-1' THEN 1.0 WHEN '1-0' THEN 0.0 WHEN '1/2-1/2' THEN 0.5 END::DOUBLE
    FROM one WHERE utc_date[1:4] = '2024' AND white <> black
),
total AS (SELECT player, count(*) AS games, avg(score) AS score, sum(moves)::BIGINT AS moves FROM side GROUP BY player),
o AS (SELECT player, opening FROM side WHERE opening <> '?' GROUP BY player, opening QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, opening) = 1),
p AS (SELECT player, opponent FROM side GROUP BY player, opponent QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, opponent) = 1),
d AS (SELECT player, utc_date AS busiest_date FROM side GROUP BY player, utc_date QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, utc_date) = 1),
w AS (SELECT player, site AS best_win FROM side WHERE score = 1 AND rating IS NOT NULL QUALIFY row_number() OVER (PARTITION BY player ORDER BY rating DESC, site) = 1)
SELECT player, games, score, moves, opening, opponent, busiest_date, best_win
FROM total LEFT JOIN o USING (player) LEFT JOIN p USING (player) LEFT JOIN d USING (player) LEFT JOIN w USING (player)
