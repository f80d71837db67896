-- Games and distinct openings per ECO code.
WITH g AS (SELECT DISTINCT ON (site) * FROM games)
SELECT eco, count(*) AS games, count(DISTINCT opening) AS openings FROM g GROUP BY eco
