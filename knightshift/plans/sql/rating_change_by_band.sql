-- Mean rating change per band and side.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), b AS (SELECT CASE WHEN (white_elo + black_elo) / 2.0 >= 0 AND (white_elo + black_elo) / 2.0 < 1500 THEN 'Below1500' WHEN (white_elo + black_elo) / 2.0 >= 1500 AND (white_elo + black_elo) / 2.0 < 2000 THEN '1500-2000' WHEN (white_elo + black_elo) / 2.0 >= 2000 AND (white_elo + black_elo) / 2.0 <= 9999 THEN 'Above2000' END AS band, white_rating_diff AS w, black_rating_diff AS bl FROM g WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL),
c AS (SELECT band, 'White' AS side, TRY_CAST(replace(w, '+', '') AS BIGINT) AS change FROM b WHERE regexp_full_match(w, '[+-]?[0-9]+')
  UNION ALL SELECT band, 'Black', TRY_CAST(replace(bl, '+', '') AS BIGINT) FROM b WHERE regexp_full_match(bl, '[+-]?[0-9]+'))
SELECT band, side, count(*) AS changes, avg(change) AS mean_change FROM c WHERE band IS NOT NULL AND change IS NOT NULL GROUP BY 1, 2
