-- White's score per band and speed.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), b AS (SELECT CASE WHEN (white_elo + black_elo) / 2.0 >= 0 AND (white_elo + black_elo) / 2.0 < 1500 THEN 'Below1500' WHEN (white_elo + black_elo) / 2.0 >= 1500 AND (white_elo + black_elo) / 2.0 < 2000 THEN '1500-2000' WHEN (white_elo + black_elo) / 2.0 >= 2000 AND (white_elo + black_elo) / 2.0 <= 9999 THEN 'Above2000' END AS band, CASE WHEN len(string_split(event, ' ')) >= 2 THEN string_split(event, ' ')[2] END AS kind, result FROM g WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2'))
SELECT band, kind, count(*) AS games, (count(*) FILTER (WHERE result = '1-0') + (count(*) FILTER (WHERE result = '1/2-1/2')) / 2.0) / count(*) AS white_score
FROM b WHERE band IS NOT NULL GROUP BY 1, 2
