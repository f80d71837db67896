-- Mating moves per piece and square.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), m AS (SELECT g.site, CAST(i - 1 AS INTEGER) AS ply, notations[i] AS token FROM g, range(1, len(notations) + 1) r(i)),
c AS (SELECT site, ply, CASE WHEN ply % 2 = 0 THEN 'White' ELSE 'Black' END AS side, token, regexp_replace(token, '[+#!?]', '', 'g') AS s FROM m),
l AS (
  SELECT site, ply, side, 'K' AS piece, CASE WHEN side = 'White' THEN 'g1' ELSE 'g8' END AS location, token FROM c WHERE s = 'O-O'
  UNION ALL SELECT site, ply, side, 'R', CASE WHEN side = 'White' THEN 'f1' ELSE 'f8' END, token FROM c WHERE s = 'O-O'
  UNION ALL SELECT site, ply, side, 'K', CASE WHEN side = 'White' THEN 'c1' ELSE 'c8' END, token FROM c WHERE s = 'O-O-O'
  UNION ALL SELECT site, ply, side, 'R', CASE WHEN side = 'White' THEN 'd1' ELSE 'd8' END, token FROM c WHERE s = 'O-O-O'
  UNION ALL SELECT site, ply, side, left(s, 1), right(replace(s, 'x', ''), 2), token FROM c WHERE s NOT IN ('O-O', 'O-O-O') AND left(s, 1) IN ('K', 'Q', 'R', 'B', 'N')
  UNION ALL SELECT site, ply, side, 'P', right(replace(split_part(s, '=', 1), 'x', ''), 2), token FROM c WHERE s NOT IN ('O-O', 'O-O-O') AND left(s, 1) IN ('a', 'b', 'c', 'd', 'e', 'f', 'g', 'h'))
SELECT piece, location, count(*) AS mates FROM l
WHERE token LIKE '%#%' AND (regexp_replace(token, '[+#!?]', '', 'g') NOT IN ('O-O', 'O-O-O') OR piece = 'R') GROUP BY 1, 2
