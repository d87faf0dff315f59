WITH r AS (
  SELECT 'odds' AS feed, file_key, day, modifiedOn FROM odds_ticks
  UNION ALL
  SELECT 'match_result' AS feed, file_key, day, modifiedOn FROM match_versions
),
d AS (
  SELECT *, strptime(day, '%Y%m%d')::DATE AS label, TRY_CAST(substr(modifiedOn, 1, 10) AS DATE) AS row_date
  FROM r WHERE regexp_full_match(day, '[0-9]{8}')
)
SELECT feed, file_key, day, count(*) AS rows,
       count(*) FILTER (WHERE row_date < label) AS late_rows,
       CAST(max(date_diff('day', row_date, label)) FILTER (WHERE row_date < label) AS INTEGER) AS max_days_late
FROM d GROUP BY feed, file_key, day
