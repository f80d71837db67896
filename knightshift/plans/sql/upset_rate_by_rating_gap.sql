-- Upsets per rating gap bucket.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), k AS (SELECT CAST(least(floor(abs(white_elo - black_elo) / 100) * 100, 800) AS INTEGER) AS gap_bucket,
  (white_elo < black_elo AND result = '1-0') OR (black_elo < white_elo AND result = '0-1') AS upset
  FROM g WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND white_elo <> black_elo AND result IN ('1-0', '0-1'))
SELECT gap_bucket, count(*) AS games, count(*) FILTER (WHERE upset) AS upsets, (count(*) FILTER (WHERE upset)) / count(*) AS upset_rate FROM k GROUP BY 1
