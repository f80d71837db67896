-- All prefixes of all games, counted.
WITH one AS (SELECT DISTINCT ON (site) * FROM games),
plain AS (SELECT result, list_transform(notations, lambda m: translate(m, '+#!?', '')) AS moves FROM one),
prefixes AS (SELECT result, moves, unnest(range(1, len(moves) + 1)) AS plies FROM plain),
keyed AS (SELECT array_to_string(moves[1:plies], ' ') AS line, plies, result FROM prefixes)
SELECT line, plies::INT AS plies, count(*) AS games, count(*) FILTER (WHERE result = '1-0') AS white_wins,
       count(*) FILTER (WHERE result = '1/2-1/2') AS draws, count(*) FILTER (WHERE result = '0-1') AS black_wins
FROM keyed GROUP BY line, plies HAVING count(*) >= 10
