WITH counts AS (
  SELECT 'bets' AS feed, file_key, count(*) AS rows FROM bet_rows GROUP BY file_key
  UNION ALL SELECT 'odds', file_key, count(*) FROM odds_ticks GROUP BY file_key
  UNION ALL SELECT 'match_result', file_key, count(*) FROM match_versions GROUP BY file_key
),
distincts AS (
  SELECT 'bets' AS feed, file_key, count(*) AS n FROM (SELECT DISTINCT * FROM bet_rows) GROUP BY file_key
  UNION ALL SELECT 'odds', file_key, count(*) FROM (SELECT DISTINCT * FROM odds_ticks) GROUP BY file_key
  UNION ALL SELECT 'match_result', file_key, count(*) FROM (SELECT DISTINCT * FROM match_versions) GROUP BY file_key
)
SELECT c.feed, c.file_key, c.rows, c.rows - d.n AS extra_copies
FROM counts c JOIN distincts d ON c.feed = d.feed AND c.file_key = d.file_key
WHERE c.rows > d.n
