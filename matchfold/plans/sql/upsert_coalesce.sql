WITH latest AS (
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
)
SELECT coalesce(b.MatchId, d.MatchId) AS MatchId, b.BetType AS BetType, b.FirstOddsId AS FirstOddsId, b.LastOddsId AS LastOddsId, b.FirstOdds1 AS FirstOdds1, b.LastOdds1 AS LastOdds1, b.FirstOdds2 AS FirstOdds2, b.LastOdds2 AS LastOdds2, b.FirstCom1 AS FirstCom1, b.FirstCom2 AS FirstCom2, b.FirstComx AS FirstComx, b.LastCom1 AS LastCom1, b.LastCom2 AS LastCom2, b.LastComx AS LastComx, b.Winlost_SGD AS Winlost_SGD, b.TurnOver_SGD AS TurnOver_SGD, b.ModifiedOn AS ModifiedOn, coalesce(d.HomeId, b.HomeId) AS HomeId, coalesce(d.AwayId, b.AwayId) AS AwayId, coalesce(d.HtHomeScore, b.HtHomeScore) AS HtHomeScore, coalesce(d.HtAwayScore, b.HtAwayScore) AS HtAwayScore, coalesce(d.FinalHomeScore, b.FinalHomeScore) AS FinalHomeScore, coalesce(d.FinalAwayScore, b.FinalAwayScore) AS FinalAwayScore, coalesce(d.EventDate, b.EventDate) AS EventDate, coalesce(d.KickOffTime, b.KickOffTime) AS KickOffTime, coalesce(d.LeagueId, b.LeagueId) AS LeagueId, coalesce(d.SportId, b.SportId) AS SportId
FROM h2h_base b FULL OUTER JOIN latest d ON b.MatchId = d.MatchId
