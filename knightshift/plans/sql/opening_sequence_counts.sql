-- Hundred most frequent six-ply sequences.
WITH g AS (SELECT DISTINCT ON (site) * FROM games)
SELECT array_to_string(list_transform(notations[1:6], lambda x: regexp_replace(x, '[+#!?]', '', 'g')), ' ') AS sequence, count(*) AS games
FROM g WHERE len(notations) >= 6 GROUP BY 1 ORDER BY games DESC, sequence ASC LIMIT 100
