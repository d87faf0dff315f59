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
rollup AS (SELECT MatchId, sum(t) AS TurnOver_SGD, sum(w) AS Winlost_SGD FROM accepted GROUP BY MatchId),
latest AS (
  SELECT homeId AS HomeId, awayId AS AwayId, matchId AS MatchId, eventDate AS EventDate, kickOffTime AS KickOffTime,
         finalHomeScore AS FinalHomeScore, finalAwayScore AS FinalAwayScore, htHomeScore AS HtHomeScore,
         htAwayScore AS HtAwayScore, leagueId AS LeagueId, sportId AS SportId
  FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn DESC NULLS LAST,
      homeId DESC NULLS LAST, awayId DESC NULLS LAST, eventDate DESC NULLS LAST, kickOffTime DESC NULLS LAST,
      finalHomeScore DESC NULLS LAST, finalAwayScore DESC NULLS LAST, htHomeScore DESC NULLS LAST,
      htAwayScore DESC NULLS LAST, leagueId DESC NULLS LAST, sportId DESC NULLS LAST) AS rn
    FROM match_versions WHERE sportId IN (1, 2, 5, 8, 9, 10, 15)
  ) WHERE rn = 1
),
odds AS (
WITH kept AS (
  SELECT * FROM odds_ticks
  WHERE betType IN (5, 11)
    AND NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
    AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01)
),
g AS (
  SELECT matchId,
         first(betType ORDER BY modifiedOn ASC NULLS FIRST, oddsId ASC NULLS FIRST) AS BetType,
         max(modifiedOn) AS ModifiedOn
  FROM kept GROUP BY matchId
),
pre AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn ASC NULLS FIRST, oddsId ASC NULLS FIRST) AS rn
    FROM kept WHERE liveIndicator = false) WHERE rn = 1
),
live AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn DESC NULLS LAST, oddsId DESC NULLS LAST) AS rn
    FROM kept WHERE liveIndicator = true) WHERE rn = 1
)
SELECT g.matchId AS MatchId, g.BetType,
       pre.oddsId AS FirstOddsId, live.oddsId AS LastOddsId,
       coalesce(pre.odds1, 0.0) AS FirstOdds1, coalesce(live.odds1, 0.0) AS LastOdds1,
       coalesce(pre.odds2, 0.0) AS FirstOdds2, coalesce(live.odds2, 0.0) AS LastOdds2,
       coalesce(pre.com1, 0.0) AS FirstCom1, coalesce(pre.com2, 0.0) AS FirstCom2, coalesce(pre.comX, 0.0) AS FirstComx,
       coalesce(live.com1, 0.0) AS LastCom1, coalesce(live.com2, 0.0) AS LastCom2, coalesce(live.comX, 0.0) AS LastComx,
       g.ModifiedOn
FROM g
LEFT JOIN pre ON g.matchId IS NOT DISTINCT FROM pre.matchId
LEFT JOIN live ON g.matchId IS NOT DISTINCT FROM live.matchId
),
keys AS (
  SELECT MatchId FROM rollup UNION SELECT MatchId FROM latest UNION SELECT MatchId FROM odds
)
SELECT k.MatchId,
       k.MatchId IN (SELECT MatchId FROM rollup WHERE MatchId IS NOT NULL) AS has_bets,
       k.MatchId IN (SELECT MatchId FROM latest WHERE MatchId IS NOT NULL) AS has_match,
       k.MatchId IN (SELECT MatchId FROM odds WHERE MatchId IS NOT NULL) AS has_odds
FROM keys k WHERE k.MatchId IS NOT NULL
