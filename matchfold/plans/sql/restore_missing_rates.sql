WITH kept AS (
  SELECT *, Winlost IS NOT NULL AND NOT regexp_full_match(Winlost, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AS bad
  FROM bet_rows WHERE SportId IN (1, 2, 5, 8, 9, 10, 15) AND Status IN ('WON', 'LOSE', 'DRAW')
),
lacking AS (
  SELECT MatchId, Currency, TransDate, coalesce(CAST(Actual_Stake AS DOUBLE), 0) AS stake, coalesce(TRY_CAST(Winlost AS DOUBLE), 0) AS paid
  FROM kept WHERE ActualRate IS NULL AND file_key NOT IN (SELECT file_key FROM kept WHERE bad)
),
wanted AS (SELECT DISTINCT Currency, TransDate FROM lacking),
rates AS (
  SELECT w.Currency, w.TransDate, b.ActualRate AS rate
  FROM wanted w JOIN bet_rows b ON b.Currency = w.Currency AND b.ActualRate IS NOT NULL AND NOT isnan(b.ActualRate)
  QUALIFY row_number() OVER (
    PARTITION BY w.Currency, w.TransDate
    ORDER BY b.TransDate > w.TransDate, abs(epoch_us(b.TransDate) - epoch_us(w.TransDate)), b.ActualRate DESC) = 1
)
SELECT MatchId, count(*) AS bets, count(*) FILTER (rate IS NULL) AS unpriced,
  sum(stake * coalesce(rate, 0)) AS TurnOver_SGD, sum((stake - paid) * coalesce(rate, 0)) AS Winlost_SGD
FROM lacking LEFT JOIN rates USING (Currency, TransDate)
GROUP BY MatchId
