WITH g AS (
    SELECT DISTINCT ON (site) site, strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS start,
           list_transform(notations, lambda m: translate(m, '+#!?', '')) AS moves
    FROM games WHERE len(notations) > 0
),
lines AS (
    SELECT site, start, k, array_to_string(moves[1:k], ' ') AS line
    FROM (SELECT *, unnest(range(1, len(moves) + 1)) AS k FROM g)
),
followers AS (
    SELECT site, k, lag(site) OVER (PARTITION BY line ORDER BY start, site) AS followed FROM lines
),
known AS (
    SELECT site, max(k) AS k, arg_max(followed, k) AS followed FROM followers WHERE followed IS NOT NULL GROUP BY site
)
SELECT site, coalesce(k, 0)::INT AS known_plies, moves[coalesce(k, 0) + 1] AS novelty, followed
FROM g LEFT JOIN known USING (site)
