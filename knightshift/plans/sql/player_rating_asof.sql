-- Each account's rating at the end of every month of 2024.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), s AS (SELECT site, event, opening, utc_date, utc_time, 'white' AS color, white AS player, black AS opponent, white_elo AS own_elo, black_elo AS opp_elo, white_title AS title, CASE result WHEN '1-0' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '0-1' THEN 'loss' END AS outcome FROM g UNION ALL SELECT site, event, opening, utc_date, utc_time, 'black', black, white, black_elo, white_elo, black_title, CASE result WHEN '0-1' THEN 'win' WHEN '1/2-1/2' THEN 'draw' WHEN '1-0' THEN 'loss' END FROM g), t AS (SELECT player, own_elo, site, left(utc_date, 7) AS month, try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS ts FROM s WHERE own_elo IS NOT NULL),
mo AS (SELECT '2024.' || lpad(CAST(m AS VARCHAR), 2, '0') AS month FROM range(1, 13) r(m))
SELECT p.username, mo.month, (SELECT arg_max(t.own_elo, (t.ts, t.site)) FROM t WHERE t.player = p.username AND t.ts IS NOT NULL AND t.month <= mo.month) AS elo
FROM players p, mo
