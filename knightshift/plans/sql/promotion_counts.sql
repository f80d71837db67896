-- Promotions per side, file and piece.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), m AS (SELECT i - 1 AS ply, notations[i] AS t FROM g, range(1, len(notations) + 1) r(i))
SELECT CASE WHEN ply % 2 = 0 THEN 'White' ELSE 'Black' END AS side, substr(t, strpos(t, '=') - 2, 1) AS file,
  substr(t, strpos(t, '=') + 1, 1) AS promoted_to, count(*) AS promotions
FROM m WHERE left(t, 1) IN ('a', 'b', 'c', 'd', 'e', 'f', 'g', 'h') AND strpos(t, '=') > 0 GROUP BY 1, 2, 3
