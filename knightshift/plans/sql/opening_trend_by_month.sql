-- Games and share per month and opening.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), c AS (SELECT left(utc_date, 7) AS month, opening, count(*) AS games FROM g GROUP BY 1, 2)
SELECT month, opening, games, share FROM (SELECT *, games / sum(games) OVER (PARTITION BY month) AS share FROM c) WHERE opening IS NOT NULL
