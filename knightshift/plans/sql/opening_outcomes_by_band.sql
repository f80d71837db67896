-- White's results per opening and band.
WITH g AS (SELECT DISTINCT ON (site) * FROM games), b AS (SELECT opening, result, CASE WHEN (white_elo + black_elo) / 2.0 >= 0 AND (white_elo + black_elo) / 2.0 < 1500 THEN 'Below1500' WHEN (white_elo + black_elo) / 2.0 >= 1500 AND (white_elo + black_elo) / 2.0 < 2000 THEN '1500-2000' WHEN (white_elo + black_elo) / 2.0 >= 2000 AND (white_elo + black_elo) / 2.0 <= 9999 THEN 'Above2000' END AS band FROM g WHERE white_elo IS NOT NULL AND black_elo IS NOT NULL AND opening IS NOT NULL),
c AS (SELECT opening, band, count(*) AS games, count(*) FILTER (WHERE result = '1-0') AS white_wins,
  count(*) FILTER (WHERE result = '1/2-1/2') AS draws, count(*) FILTER (WHERE result = '0-1') AS black_wins
  FROM b WHERE band IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN white_wins + draws + black_wins > 0 THEN (white_wins + draws / 2.0) / (white_wins + draws + black_wins) END AS white_score FROM c
