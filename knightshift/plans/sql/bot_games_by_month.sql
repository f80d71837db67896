-- Share of bot games per month.
WITH g AS (SELECT DISTINCT ON (site) * FROM games)
SELECT left(utc_date, 7) AS month, count(*) AS games, count(*) FILTER (WHERE white_title = 'BOT' OR black_title = 'BOT') AS bot_games,
  (count(*) FILTER (WHERE white_title = 'BOT' OR black_title = 'BOT')) / count(*) AS bot_share FROM g GROUP BY 1
