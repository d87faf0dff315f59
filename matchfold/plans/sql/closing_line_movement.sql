WITH s AS (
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
)
SELECT MatchId, BetType, LastOdds1 / FirstOdds1 - 1 AS move1,
       CASE WHEN FirstOdds2 > 0 AND NOT isnan(FirstOdds2) AND LastOdds2 > 0 AND NOT isnan(LastOdds2)
            THEN LastOdds2 / FirstOdds2 - 1 END AS move2
FROM s
WHERE MatchId IS NOT NULL AND FirstOdds1 > 0 AND NOT isnan(FirstOdds1) AND LastOdds1 > 0 AND NOT isnan(LastOdds1)
