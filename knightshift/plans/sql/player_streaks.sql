-- Gaps and islands: a streak is the wins between two games that were not won.
WITH one AS (SELECT DISTINCT ON (site) * FROM games),
played AS (
    SELECT unnest([{'player': white, 'won': result = '1-0'}, {'player': black, 'won': result = '0-1'}], recursive := true), site,
           strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S') AS start
    FROM one WHERE result IN ('1-0', '0-1', '1/2-1/2') AND white <> black
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE NOT won) OVER (PARTITION BY player ORDER BY start, site ROWS UNBOUNDED PRECEDING) AS run FROM played
),
streaks AS (
    SELECT player, run, count(*) AS wins, min(start) AS first_start, max(start) AS last_start FROM numbered WHERE won GROUP BY player, run
)
SELECT player, wins, first_start, last_start FROM streaks
QUALIFY row_number() OVER (PARTITION BY player ORDER BY wins DESC, run) = 1
