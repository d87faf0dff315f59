SELECT homeId AS HomeId, awayId AS AwayId, matchId AS MatchId, eventDate AS EventDate, kickOffTime AS KickOffTime,
       finalHomeScore AS FinalHomeScore, finalAwayScore AS FinalAwayScore, htHomeScore AS HtHomeScore,
       htAwayScore AS HtAwayScore, leagueId AS LeagueId, sportId AS SportId, modifiedOn
FROM match_versions WHERE sportId IN (1, 2, 5, 8, 9, 10, 15)
