-- Results within pairs who met at least twice.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), p AS (SELECT least(white, black) AS a, greatest(white, black) AS b, white, black, result FROM g)
SELECT a AS player_a, b AS player_b, count(*) AS games,
  count(*) FILTER (WHERE (result = '1-0' AND white = a) OR (result = '0-1' AND black = a)) AS a_wins,
  count(*) FILTER (WHERE (result = '1-0' AND white = b) OR (result = '0-1' AND black = b)) AS b_wins,
  count(*) FILTER (WHERE result = '1/2-1/2') AS draws
FROM p GROUP BY 1, 2 HAVING count(*) >= 2
