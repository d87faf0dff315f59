WITH kept AS (
  SELECT *,
    coalesce(TRY_CAST(Actual_Stake AS DOUBLE), 0) * coalesce(ActualRate, 0) AS t,
    (coalesce(TRY_CAST(Actual_Stake AS DOUBLE), 0) - coalesce(TRY_CAST(Winlost AS DOUBLE), 0)) * coalesce(ActualRate, 0) AS w,
    (Winlost IS NOT NULL AND NOT regexp_full_match(Winlost, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS bad
  FROM bet_rows
  WHERE SportId IN (1, 2, 5, 8, 9, 10, 15) AND Status IN ('WON', 'LOSE', 'DRAW')
),
rejected AS (SELECT DISTINCT file_key FROM kept WHERE bad),
accepted AS (SELECT * FROM kept WHERE file_key NOT IN (SELECT file_key FROM rejected))
SELECT BetId, MatchId, file_key, t AS TurnOver_SGD, w AS Winlost_SGD FROM accepted
