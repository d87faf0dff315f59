WITH kept AS (
  SELECT *,
    coalesce(TRY_CAST(Actual_Stake AS DOUBLE), 0) * coalesce(ActualRate, 0) AS t,
    (coalesce(TRY_CAST(Actual_Stake AS DOUBLE), 0) - coalesce(TRY_CAST(Winlost AS DOUBLE), 0)) * coalesce(ActualRate, 0) AS w,
    (Winlost IS NOT NULL AND NOT regexp_full_match(Winlost, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS bad
  FROM bet_rows
  WHERE SportId IN (1, 2, 5, 8, 9, 10, 15) AND Status IN ('WON', 'LOSE', 'DRAW')
),
rejected AS (SELECT DISTINCT file_key FROM kept WHERE bad),
accepted AS (SELECT * FROM kept WHERE file_key NOT IN (SELECT file_key FROM rejected)),
rollup AS (SELECT MatchId, sum(t) AS TurnOver_SGD, sum(w) AS Winlost_SGD FROM accepted GROUP BY MatchId)
SELECT coalesce(b.MatchId, d.MatchId) AS MatchId, b.BetType AS BetType, b.HomeId AS HomeId, b.AwayId AS AwayId, b.HtHomeScore AS HtHomeScore, b.HtAwayScore AS HtAwayScore, b.FinalHomeScore AS FinalHomeScore, b.FinalAwayScore AS FinalAwayScore, b.EventDate AS EventDate, b.KickOffTime AS KickOffTime, b.LeagueId AS LeagueId, b.SportId AS SportId, b.FirstOddsId AS FirstOddsId, b.LastOddsId AS LastOddsId, b.FirstOdds1 AS FirstOdds1, b.LastOdds1 AS LastOdds1, b.FirstOdds2 AS FirstOdds2, b.LastOdds2 AS LastOdds2, b.FirstCom1 AS FirstCom1, b.FirstCom2 AS FirstCom2, b.FirstComx AS FirstComx, b.LastCom1 AS LastCom1, b.LastCom2 AS LastCom2, b.LastComx AS LastComx, coalesce(b.Winlost_SGD, 0) + coalesce(d.Winlost_SGD, 0) AS Winlost_SGD, coalesce(b.TurnOver_SGD, 0) + coalesce(d.TurnOver_SGD, 0) AS TurnOver_SGD, b.ModifiedOn AS ModifiedOn
FROM h2h_base b FULL OUTER JOIN rollup d ON b.MatchId = d.MatchId
