WITH delta AS (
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
stacked AS (
  SELECT MatchId, BetType, HomeId, AwayId, HtHomeScore, HtAwayScore, FinalHomeScore, FinalAwayScore, EventDate, KickOffTime, LeagueId, SportId, FirstOddsId, LastOddsId, FirstOdds1, LastOdds1, FirstOdds2, LastOdds2, FirstCom1, FirstCom2, FirstComx, LastCom1, LastCom2, LastComx, Winlost_SGD, TurnOver_SGD, ModifiedOn, 0 AS src FROM h2h_base
  UNION ALL
  SELECT MatchId, BetType, CAST(NULL AS BIGINT) AS HomeId, CAST(NULL AS BIGINT) AS AwayId, CAST(NULL AS BIGINT) AS HtHomeScore, CAST(NULL AS BIGINT) AS HtAwayScore, CAST(NULL AS BIGINT) AS FinalHomeScore, CAST(NULL AS BIGINT) AS FinalAwayScore, CAST(NULL AS VARCHAR) AS EventDate, CAST(NULL AS VARCHAR) AS KickOffTime, CAST(NULL AS BIGINT) AS LeagueId, CAST(NULL AS BIGINT) AS SportId, FirstOddsId, LastOddsId, FirstOdds1, LastOdds1, FirstOdds2, LastOdds2, FirstCom1, FirstCom2, FirstComx, LastCom1, LastCom2, LastComx, CAST(NULL AS DOUBLE) AS Winlost_SGD, CAST(NULL AS DOUBLE) AS TurnOver_SGD, ModifiedOn, 1 AS src FROM delta
)
SELECT MatchId, arg_max(BetType, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE BetType IS NOT NULL) AS BetType, arg_max(HomeId, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE HomeId IS NOT NULL) AS HomeId, arg_max(AwayId, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE AwayId IS NOT NULL) AS AwayId, arg_max(HtHomeScore, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE HtHomeScore IS NOT NULL) AS HtHomeScore, arg_max(HtAwayScore, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE HtAwayScore IS NOT NULL) AS HtAwayScore, arg_max(FinalHomeScore, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FinalHomeScore IS NOT NULL) AS FinalHomeScore, arg_max(FinalAwayScore, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FinalAwayScore IS NOT NULL) AS FinalAwayScore, arg_max(EventDate, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE EventDate IS NOT NULL) AS EventDate, arg_max(KickOffTime, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE KickOffTime IS NOT NULL) AS KickOffTime, arg_max(LeagueId, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE LeagueId IS NOT NULL) AS LeagueId, arg_max(SportId, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE SportId IS NOT NULL) AS SportId, arg_min(FirstOddsId, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FirstOddsId IS NOT NULL) AS FirstOddsId, arg_max(LastOddsId, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE LastOddsId IS NOT NULL) AS LastOddsId, arg_min(FirstOdds1, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FirstOdds1 IS NOT NULL) AS FirstOdds1, arg_max(LastOdds1, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE LastOdds1 IS NOT NULL) AS LastOdds1, arg_min(FirstOdds2, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FirstOdds2 IS NOT NULL) AS FirstOdds2, arg_max(LastOdds2, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE LastOdds2 IS NOT NULL) AS LastOdds2, arg_min(FirstCom1, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FirstCom1 IS NOT NULL) AS FirstCom1, arg_min(FirstCom2, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FirstCom2 IS NOT NULL) AS FirstCom2, arg_min(FirstComx, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE FirstComx IS NOT NULL) AS FirstComx, arg_max(LastCom1, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE LastCom1 IS NOT NULL) AS LastCom1, arg_max(LastCom2, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE LastCom2 IS NOT NULL) AS LastCom2, arg_max(LastComx, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE LastComx IS NOT NULL) AS LastComx, arg_max(Winlost_SGD, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE Winlost_SGD IS NOT NULL) AS Winlost_SGD, arg_max(TurnOver_SGD, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE TurnOver_SGD IS NOT NULL) AS TurnOver_SGD, arg_max(ModifiedOn, {'h': ModifiedOn IS NOT NULL, 'm': coalesce(ModifiedOn, ''), 's': src}) FILTER (WHERE ModifiedOn IS NOT NULL) AS ModifiedOn
FROM stacked GROUP BY MatchId
