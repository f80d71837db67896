-- First moves per band and their share.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), b AS (SELECT CASE WHEN (white_elo + black_elo) / 2.0 >= 0 AND (white_elo + black_elo) / 2.0 < 1500 THEN 'Below1500' WHEN (white_elo + black_elo) / 2.0 >= 1500 AND (white_elo + black_elo) / 2.0 < 2000 THEN '1500-2000' WHEN (white_elo + black_elo) / 2.0 >= 2000 AND (white_elo + black_elo) / 2.0 <= 9999 THEN 'Above2000' END AS band, regexp_replace(notations[1], '[+#!?]', '', 'g') AS first_move FROM g WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND len(notations) > 0),
c AS (SELECT band, first_move, count(*) AS games FROM b WHERE band IS NOT NULL GROUP BY 1, 2)
SELECT band, first_move, games, games / sum(games) OVER (PARTITION BY band) AS share FROM c
