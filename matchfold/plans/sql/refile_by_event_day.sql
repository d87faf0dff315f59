WITH days AS (
  SELECT 'bets' AS feed, strftime(TransDate, '%Y-%m-%d') AS event_day, day, file_key FROM bet_rows
  UNION ALL SELECT 'odds', left(nullif(modifiedOn, ''), 10), day, file_key FROM odds_ticks
  UNION ALL SELECT 'match_result', left(nullif(modifiedOn, ''), 10), day, file_key FROM match_versions
)
SELECT feed, event_day, count(*) AS rows, count(*) FILTER (day IS DISTINCT FROM replace(event_day, '-', '')) AS moved_rows,
  count(DISTINCT file_key) AS objects
FROM days GROUP BY feed, event_day
