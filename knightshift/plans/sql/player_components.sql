-- Communities: every player reachable through a chain of games; the component is the smallest name.
WITH RECURSIVE g AS (
    SELECT DISTINCT ON (site) site, white, black FROM games
),
vertices AS (
    SELECT white AS player FROM g WHERE white IS NOT NULL
    UNION
    SELECT black FROM g WHERE black IS NOT NULL
),
edges AS (
    SELECT white AS src, black AS dst FROM g WHERE white IS NOT NULL AND black IS NOT NULL
    UNION
    SELECT black, white FROM g WHERE white IS NOT NULL AND black IS NOT NULL
),
reach(player, other) AS (
    SELECT player, player FROM vertices
    UNION
    SELECT r.player, e.dst FROM reach r JOIN edges e ON e.src = r.other
)
SELECT player, min(other) AS component, count(*) AS component_size
FROM reach
GROUP BY player
