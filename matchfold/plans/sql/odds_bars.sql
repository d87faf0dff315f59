WITH kept AS (
  SELECT DISTINCT ON (oddsId) * FROM odds_ticks
  WHERE betType IN (5, 11) AND matchId IS NOT NULL
    AND NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
    AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01)
    AND regexp_full_match(modifiedOn, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}') AND TRY_CAST(modifiedOn AS TIMESTAMP) IS NOT NULL
),
prices AS (
  SELECT matchId, 'odds1' AS selection, modifiedOn, oddsId, odds1 AS price FROM kept WHERE betType = 11
  UNION ALL SELECT matchId, 'odds2', modifiedOn, oddsId, odds2 FROM kept WHERE betType = 11
  UNION ALL SELECT matchId, 'com1', modifiedOn, oddsId, com1 FROM kept WHERE betType = 5
  UNION ALL SELECT matchId, 'comX', modifiedOn, oddsId, comX FROM kept WHERE betType = 5
  UNION ALL SELECT matchId, 'com2', modifiedOn, oddsId, com2 FROM kept WHERE betType = 5
),
traded AS (
  SELECT matchId, selection, date_trunc('hour', CAST(modifiedOn AS TIMESTAMP)) AS hour, count(*) AS ticks,
    first(price ORDER BY modifiedOn, oddsId) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY modifiedOn, oddsId) AS close
  FROM prices WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY ALL
),
hours AS (
  SELECT matchId, selection, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM traded GROUP BY matchId, selection
),
bars AS (
  SELECT h.matchId, h.selection, h.hour, t.ticks, t.open, t.high, t.low,
    last_value(t.close IGNORE NULLS) OVER (PARTITION BY h.matchId, h.selection ORDER BY h.hour) AS close
  FROM hours h LEFT JOIN traded t USING (matchId, selection, hour)
)
SELECT matchId, selection, hour, coalesce(ticks, 0) AS ticks, coalesce(open, close) AS open, coalesce(high, close) AS high,
  coalesce(low, close) AS low, close
FROM bars
