-- Frequency of each move and reply pair.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), m AS (SELECT regexp_replace(notations[i], '[+#!?]', '', 'g') AS move, regexp_replace(notations[i + 1], '[+#!?]', '', 'g') AS reply FROM g, range(1, len(notations)) r(i))
SELECT move, reply, count(*) AS pairs FROM m GROUP BY 1, 2
