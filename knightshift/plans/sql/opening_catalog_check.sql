-- Opening tags against the catalog: games, known name, and games whose first moves fit a line of that name.
WITH g AS (
    SELECT DISTINCT ON (site) site, opening, list_transform(notations, lambda t: translate(t, '+#!?', '')) AS moves
    FROM games
    WHERE opening IS NOT NULL AND opening <> '?'
),
cat AS (
    SELECT name,
           list_transform(
               list_filter(string_split_regex(trim(regexp_replace(pgn, '\d+\.+', ' ', 'g')), '\s+'), lambda t: t <> ''),
               lambda t: translate(t, '+#!?', '')) AS moves
    FROM opening_catalog
),
per AS (
    SELECT g.site, g.opening,
           EXISTS (SELECT 1 FROM cat WHERE cat.name = g.opening) AS known,
           EXISTS (SELECT 1 FROM cat WHERE cat.name = g.opening AND len(g.moves) >= len(cat.moves)
                   AND g.moves[1:len(cat.moves)] = cat.moves) AS fits
    FROM g
)
SELECT opening, count(*) AS games, bool_or(known) AS in_catalog, count(*) FILTER (WHERE fits) AS matching_games
FROM per
GROUP BY opening
