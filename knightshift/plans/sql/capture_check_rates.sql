-- Moves, captures, checks and mates per piece.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), m AS (SELECT notations[i] AS t, regexp_replace(notations[i], '[+#!?]', '', 'g') AS s FROM g, range(1, len(notations) + 1) r(i)),
p AS (SELECT t, CASE WHEN s IN ('O-O', 'O-O-O') THEN 'K' WHEN left(s, 1) IN ('K', 'Q', 'R', 'B', 'N') THEN left(s, 1) WHEN left(s, 1) IN ('a', 'b', 'c', 'd', 'e', 'f', 'g', 'h') THEN 'P' END AS piece FROM m)
SELECT piece, count(*) AS moves, count(*) FILTER (WHERE t LIKE '%x%') AS captures, count(*) FILTER (WHERE t LIKE '%+%') AS checks,
  count(*) FILTER (WHERE t LIKE '%#%') AS mates, (count(*) FILTER (WHERE t LIKE '%x%')) / count(*) AS capture_rate
FROM p WHERE piece IS NOT NULL GROUP BY piece
