WITH t AS (
  SELECT DISTINCT oddsId, matchId, betType, modifiedOn,
    coalesce(NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
      AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01), false) AS is_open
  FROM odds_ticks WHERE betType IN (5, 11) AND matchId IS NOT NULL AND modifiedOn IS NOT NULL
),
n AS (
  SELECT *, count(*) FILTER (is_open) OVER w AS opened,
    min(CASE WHEN is_open THEN modifiedOn END) OVER (PARTITION BY matchId, betType ORDER BY modifiedOn, oddsId
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_open
  FROM t WINDOW w AS (PARTITION BY matchId, betType ORDER BY modifiedOn, oddsId ROWS UNBOUNDED PRECEDING)
)
SELECT first(oddsId ORDER BY modifiedOn, oddsId) AS first_tick, matchId, betType,
  min(modifiedOn) AS suspended_at, min(next_open) AS resumed_at, count(*) AS ticks
FROM n WHERE NOT is_open GROUP BY matchId, betType, opened
