-- Places by rank() over each tournament.
WITH one AS (SELECT DISTINCT ON (site) * FROM games),
side AS (
    SELECT event, unnest([{'player': white, 'opponent': black, 'score': CASE result WHEN '1-0' THEN 1.0 WHEN '0-1' THEN 0.0 ELSE 0.5 END::DOUBLE},
                          {'player': black, 'opponent': white, 'score': CASE result WHEN '0-1' THEN 1.0 WHEN '1-0' THEN 0.0 ELSE 0.5 END::DOUBLE}], recursive := true)
    FROM one WHERE result IN ('1-0', '0-1', '1/2-1/2') AND white <> black AND event NOT LIKE '% game'
),
total AS (SELECT event, player, count(*) AS games, sum(score) AS points FROM side GROUP BY ALL),
beaten AS (SELECT s.event, s.player, sum(s.score * t.points) AS tie_break FROM side s JOIN total t ON t.event = s.event AND t.player = s.opponent GROUP BY ALL)
SELECT event, player, games, points, tie_break, rank() OVER (PARTITION BY event ORDER BY points DESC, tie_break DESC) AS place
FROM total JOIN beaten USING (event, player)
