-- Outcomes per game length in plies.
WITH g AS (SELECT DISTINCT ON (site) * FROM games)
SELECT CAST(len(notations) AS INTEGER) AS "Plies",
  count(*) FILTER (WHERE result = '0-1') AS "BlackWins",
  count(*) FILTER (WHERE result = '1-0') AS "WhiteWins",
  count(*) FILTER (WHERE result = '1/2-1/2') AS "Draw"
FROM g WHERE result IS NOT NULL AND result <> '' GROUP BY 1
