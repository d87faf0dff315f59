SELECT matchId, modifiedOn, homeId, awayId, eventDate, kickOffTime, finalHomeScore, finalAwayScore,
       htHomeScore, htAwayScore, leagueId, sportId
FROM (
  SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn DESC NULLS LAST,
    homeId DESC NULLS LAST, awayId DESC NULLS LAST, eventDate DESC NULLS LAST, kickOffTime DESC NULLS LAST,
    finalHomeScore DESC NULLS LAST, finalAwayScore DESC NULLS LAST, htHomeScore DESC NULLS LAST,
    htAwayScore DESC NULLS LAST, leagueId DESC NULLS LAST, sportId DESC NULLS LAST) AS rn
  FROM match_versions WHERE sportId IN (1, 2, 5, 8, 9, 10, 15)
) WHERE rn = 1
