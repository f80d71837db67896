-- Each game's opening: the catalog line with the most moves that the game begins with.
WITH g AS (
    SELECT DISTINCT ON (site) site, list_transform(notations, lambda t: translate(t, '+#!?', '')) AS moves
    FROM games
),
cat AS (
    SELECT eco, name,
           list_transform(
               list_filter(string_split_regex(trim(regexp_replace(pgn, '\d+\.+', ' ', 'g')), '\s+'), lambda t: t <> ''),
               lambda t: translate(t, '+#!?', '')) AS moves
    FROM opening_catalog
),
fits AS (
    SELECT g.site, cat.eco, cat.name, len(cat.moves) AS plies,
           row_number() OVER (PARTITION BY g.site ORDER BY len(cat.moves) DESC, cat.eco, cat.name) AS rn
    FROM g JOIN cat ON len(g.moves) >= len(cat.moves) AND g.moves[1:len(cat.moves)] = cat.moves
)
SELECT g.site, f.eco, f.name, CAST(coalesce(f.plies, 0) AS INTEGER) AS matched_plies
FROM g LEFT JOIN fits f ON f.site = g.site AND f.rn = 1
