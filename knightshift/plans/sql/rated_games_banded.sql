-- Rated games with mean rating, bucket and band.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), e AS (SELECT site, (white_elo + black_elo) / 2.0 AS elo FROM g WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL)
SELECT site, elo AS "Elo",
  CASE WHEN elo >= 0 AND elo < 1500 THEN 0.0 WHEN elo >= 1500 AND elo < 2000 THEN 1.0 WHEN elo >= 2000 AND elo <= 9999 THEN 2.0 END AS "EloRangeID",
  CASE WHEN elo >= 0 AND elo < 1500 THEN 'Below1500' WHEN elo >= 1500 AND elo < 2000 THEN '1500-2000' WHEN elo >= 2000 AND elo <= 9999 THEN 'Above2000' END AS "EloRange"
FROM e
