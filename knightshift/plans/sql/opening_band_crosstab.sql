-- Game counts of every opening per rating band.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), b AS (SELECT opening, CASE WHEN (white_elo + black_elo) / 2.0 >= 0 AND (white_elo + black_elo) / 2.0 < 1500 THEN 'Below1500' WHEN (white_elo + black_elo) / 2.0 >= 1500 AND (white_elo + black_elo) / 2.0 < 2000 THEN '1500-2000' WHEN (white_elo + black_elo) / 2.0 >= 2000 AND (white_elo + black_elo) / 2.0 <= 9999 THEN 'Above2000' END AS band FROM g WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND opening IS NOT NULL)
SELECT opening AS "Opening",
  count(*) FILTER (WHERE band = 'Below1500') AS "Below1500",
  count(*) FILTER (WHERE band = '1500-2000') AS "From1500To2000",
  count(*) FILTER (WHERE band = 'Above2000') AS "Above2000",
  count(*) AS "Total"
FROM b WHERE band IS NOT NULL GROUP BY opening
