WITH v AS (
  SELECT * FROM match_versions WHERE sportId IN (1, 2, 5, 8, 9, 10, 15) AND modifiedOn IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY matchId, modifiedOn ORDER BY
    homeId DESC NULLS LAST, awayId DESC NULLS LAST, eventDate DESC NULLS LAST, kickOffTime DESC NULLS LAST,
    finalHomeScore DESC NULLS LAST, finalAwayScore DESC NULLS LAST, htHomeScore DESC NULLS LAST,
    htAwayScore DESC NULLS LAST, leagueId DESC NULLS LAST, sportId DESC NULLS LAST) = 1
),
s AS (
  SELECT *, concat_ws('|', coalesce(homeId::text, '-'), coalesce(awayId::text, '-'), coalesce(eventDate, '-'),
    coalesce(kickOffTime, '-'), coalesce(finalHomeScore::text, '-'), coalesce(finalAwayScore::text, '-'),
    coalesce(htHomeScore::text, '-'), coalesce(htAwayScore::text, '-'), coalesce(leagueId::text, '-'), sportId::text) AS state
  FROM v
),
starts AS (
  SELECT * FROM s QUALIFY lag(state) OVER (PARTITION BY matchId ORDER BY modifiedOn) IS DISTINCT FROM state
)
SELECT matchId AS MatchId, modifiedOn AS valid_from,
  lead(modifiedOn) OVER (PARTITION BY matchId ORDER BY modifiedOn) AS valid_to,
  homeId AS HomeId, awayId AS AwayId, eventDate AS EventDate, kickOffTime AS KickOffTime,
  finalHomeScore AS FinalHomeScore, finalAwayScore AS FinalAwayScore, htHomeScore AS HtHomeScore,
  htAwayScore AS HtAwayScore, leagueId AS LeagueId, sportId AS SportId
FROM starts
