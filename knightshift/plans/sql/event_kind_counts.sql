-- Games per mode and speed.
WITH g AS (SELECT DISTINCT ON (site) * FROM games)
SELECT string_split(event, ' ')[1] AS mode, CASE WHEN len(string_split(event, ' ')) >= 2 THEN string_split(event, ' ')[2] END AS kind, count(*) AS games FROM g GROUP BY 1, 2
