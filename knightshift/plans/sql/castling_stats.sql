-- Castling per side and kind.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), m AS (SELECT g.site, i - 1 AS ply, regexp_replace(notations[i], '[+#!?]', '', 'g') AS s FROM g, range(1, len(notations) + 1) r(i)),
c AS (SELECT site, CASE WHEN ply % 2 = 0 THEN 'White' ELSE 'Black' END AS side, s AS kind, ply // 2 + 1 AS move FROM m WHERE s IN ('O-O', 'O-O-O')),
k AS (SELECT * FROM (VALUES ('White', 'O-O'), ('White', 'O-O-O'), ('Black', 'O-O'), ('Black', 'O-O-O')) v(side, kind))
SELECT k.side, k.kind, count(DISTINCT c.site) AS games, count(c.site) AS moves, avg(c.move) AS mean_move
FROM k LEFT JOIN c ON k.side = c.side AND k.kind = c.kind GROUP BY 1, 2
