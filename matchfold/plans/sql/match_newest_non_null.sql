WITH v AS (SELECT * FROM match_versions)
SELECT m.matchId,
  (SELECT sportId FROM v x WHERE x.matchId = m.matchId AND sportId IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, sportId DESC LIMIT 1) AS sportId,
  (SELECT leagueId FROM v x WHERE x.matchId = m.matchId AND leagueId IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, leagueId DESC LIMIT 1) AS leagueId,
  (SELECT homeId FROM v x WHERE x.matchId = m.matchId AND homeId IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, homeId DESC LIMIT 1) AS homeId,
  (SELECT awayId FROM v x WHERE x.matchId = m.matchId AND awayId IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, awayId DESC LIMIT 1) AS awayId,
  (SELECT eventDate FROM v x WHERE x.matchId = m.matchId AND eventDate IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, eventDate DESC LIMIT 1) AS eventDate,
  (SELECT kickOffTime FROM v x WHERE x.matchId = m.matchId AND kickOffTime IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, kickOffTime DESC LIMIT 1) AS kickOffTime,
  (SELECT htHomeScore FROM v x WHERE x.matchId = m.matchId AND htHomeScore IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, htHomeScore DESC LIMIT 1) AS htHomeScore,
  (SELECT htAwayScore FROM v x WHERE x.matchId = m.matchId AND htAwayScore IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, htAwayScore DESC LIMIT 1) AS htAwayScore,
  (SELECT finalHomeScore FROM v x WHERE x.matchId = m.matchId AND finalHomeScore IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, finalHomeScore DESC LIMIT 1) AS finalHomeScore,
  (SELECT finalAwayScore FROM v x WHERE x.matchId = m.matchId AND finalAwayScore IS NOT NULL ORDER BY modifiedOn DESC NULLS LAST, finalAwayScore DESC LIMIT 1) AS finalAwayScore,
  max(m.modifiedOn) AS modifiedOn
FROM v m GROUP BY m.matchId
