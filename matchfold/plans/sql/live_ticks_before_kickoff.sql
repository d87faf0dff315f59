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
),
early AS (
  SELECT t.oddsId, t.matchId, t.modifiedOn, l.KickOffTime
  FROM odds_ticks t JOIN latest l ON t.matchId = l.MatchId
  WHERE t.liveIndicator = true AND t.modifiedOn IS NOT NULL AND l.KickOffTime IS NOT NULL
    AND substr(t.modifiedOn, 1, 19) < l.KickOffTime
)
SELECT DISTINCT oddsId, matchId, modifiedOn, KickOffTime FROM early
