WITH f AS (
  SELECT file_key, landed_at,
         CASE WHEN strpos(file_key, '/') = 0 THEN 'fail'
              WHEN split_part(file_key, '/', 2) IN ('bets', 'odds', 'match_result') THEN split_part(file_key, '/', 2)
              ELSE 'other' END AS route
  FROM landed_files
),
c AS (
  SELECT 'bets' AS feed, file_key, count(*) AS rows, count(DISTINCT MatchId) AS matches FROM bet_rows GROUP BY file_key
  UNION ALL SELECT 'odds', file_key, count(*), count(DISTINCT matchId) FROM odds_ticks GROUP BY file_key
  UNION ALL SELECT 'match_result', file_key, count(*), count(DISTINCT matchId) FROM match_versions GROUP BY file_key
)
SELECT f.file_key, f.route, f.landed_at,
       CASE WHEN f.route IN ('bets', 'odds', 'match_result') THEN coalesce(c.rows, 0) END AS rows,
       CASE WHEN f.route IN ('bets', 'odds', 'match_result') THEN coalesce(c.matches, 0) END AS matches
FROM f LEFT JOIN c ON c.file_key = f.file_key AND c.feed = f.route
