-- Games, players and share per time control.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), p AS (SELECT time_control, count(DISTINCT name) AS players FROM (SELECT time_control, white AS name FROM g UNION ALL SELECT time_control, black FROM g) GROUP BY 1),
c AS (SELECT time_control, count(*) AS games FROM g GROUP BY 1)
SELECT c.time_control, c.games, p.players, c.games / sum(c.games) OVER () AS share FROM c JOIN p USING (time_control)
