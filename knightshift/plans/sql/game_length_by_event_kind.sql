-- Game length statistics per speed.
WITH g AS (SELECT DISTINCT ON (site) * FROM games)
SELECT CASE WHEN len(string_split(event, ' ')) >= 2 THEN string_split(event, ' ')[2] END AS kind, count(*) AS games, CAST(min(len(notations)) AS INTEGER) AS min_plies,
  CAST(max(len(notations)) AS INTEGER) AS max_plies, avg(len(notations)) AS mean_plies,
  CAST(quantile_disc(len(notations), 0.5) AS INTEGER) AS median_plies
FROM g GROUP BY 1
