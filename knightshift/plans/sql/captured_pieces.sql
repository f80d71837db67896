-- The piece on a square is the newest earlier landing there, found by a self-join instead of a window.
WITH one AS (SELECT DISTINCT ON (site) * FROM games),
m AS (SELECT site, i - 1 AS ply, notations[i] AS token, regexp_replace(notations[i], '[+#!?]', '', 'g') AS s FROM one, range(1, len(notations) + 1) r(i)),
l AS (
    SELECT site, ply, token, left(s, 1) AS piece, right(replace(s, 'x', ''), 2) AS location, left(s, 1) AS landed FROM m WHERE s[1] IN ('K', 'Q', 'R', 'B', 'N')
    UNION ALL
    SELECT site, ply, token, 'P', right(replace(split_part(s, '=', 1), 'x', ''), 2), CASE WHEN s LIKE '%=%' THEN left(split_part(s, '=', 2), 1) ELSE 'P' END
    FROM m WHERE s[1] BETWEEN 'a' AND 'h'
    UNION ALL
    SELECT site, ply, token, p, CASE WHEN p = 'K' THEN CASE s WHEN 'O-O' THEN 'g' ELSE 'c' END ELSE CASE s WHEN 'O-O' THEN 'f' ELSE 'd' END END
           || CASE WHEN ply % 2 = 0 THEN '1' ELSE '8' END, p
    FROM m, (VALUES ('K'), ('R')) pieces(p) WHERE s IN ('O-O', 'O-O-O')
),
taken AS (
    SELECT x.site, x.ply, x.piece, x.location, arg_max(e.landed, e.ply) AS stood,
           bool_or(x.piece = 'P' AND e2.piece = 'P') AS passing
    FROM l x
    LEFT JOIN l e ON e.site = x.site AND e.location = x.location AND e.ply < x.ply
    LEFT JOIN l e2 ON e2.site = x.site AND e2.ply = x.ply - 1 AND e2.token NOT LIKE '%x%'
        AND x.location[2] = CASE WHEN x.ply % 2 = 0 THEN '6' ELSE '3' END
        AND e2.location = x.location[1] || CASE WHEN x.ply % 2 = 0 THEN '5' ELSE '4' END
    WHERE x.token LIKE '%x%' GROUP BY ALL
)
SELECT CASE WHEN ply % 2 = 0 THEN 'White' ELSE 'Black' END AS side, piece,
       CASE WHEN passing THEN 'P' WHEN stood IS NOT NULL THEN stood WHEN location[2] IN ('2', '7') THEN 'P'
            WHEN location[2] IN ('1', '8') THEN 'RNBQKBNR'[ascii(location[1]) - 96] END AS captured, count(*) AS captures
FROM taken GROUP BY ALL
