-- Share of each termination per speed.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), c AS (SELECT CASE WHEN len(string_split(event, ' ')) >= 2 THEN string_split(event, ' ')[2] END AS kind, termination, count(*) AS games FROM g GROUP BY 1, 2)
SELECT kind, termination, games, games / sum(games) OVER (PARTITION BY kind) AS share FROM c
