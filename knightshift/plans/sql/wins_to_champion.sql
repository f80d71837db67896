-- Breadth-first search from the champion to those who beat the players found so far.
WITH RECURSIVE players AS (SELECT white AS player, white_elo AS elo FROM games UNION ALL SELECT black, black_elo FROM games),
champion AS (SELECT player FROM players WHERE elo IS NOT NULL ORDER BY elo DESC, player LIMIT 1),
beat AS (
    SELECT DISTINCT CASE result WHEN '1-0' THEN white ELSE black END AS winner, CASE result WHEN '1-0' THEN black ELSE white END AS loser
    FROM games WHERE result IN ('1-0', '0-1')
),
found AS (
    SELECT player, 0 AS wins FROM champion
    UNION
    SELECT winner, wins + 1 FROM found JOIN beat ON loser = player WHERE wins < 40
),
best AS (SELECT player, min(wins) AS wins FROM found GROUP BY player),
via AS (
    SELECT w.player, min(b.loser) AS via FROM best w JOIN beat b ON b.winner = w.player JOIN best l ON l.player = b.loser AND l.wins = w.wins - 1
    GROUP BY w.player
)
SELECT p.player, best.wins, via.via FROM (SELECT DISTINCT player FROM players) p LEFT JOIN best USING (player) LEFT JOIN via USING (player)
