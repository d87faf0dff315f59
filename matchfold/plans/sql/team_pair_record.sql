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
s AS (
  SELECT least(HomeId, AwayId) AS team_a, greatest(HomeId, AwayId) AS team_b,
         CASE WHEN HomeId < AwayId THEN FinalHomeScore ELSE FinalAwayScore END AS a,
         CASE WHEN HomeId < AwayId THEN FinalAwayScore ELSE FinalHomeScore END AS b
  FROM latest
  WHERE HomeId IS NOT NULL AND AwayId IS NOT NULL AND FinalHomeScore IS NOT NULL
    AND FinalAwayScore IS NOT NULL AND HomeId <> AwayId
)
SELECT team_a, team_b, count(*) AS played,
       count(*) FILTER (WHERE a > b) AS a_wins, count(*) FILTER (WHERE b > a) AS b_wins,
       count(*) FILTER (WHERE a = b) AS draws, CAST(sum(a) AS BIGINT) AS a_score, CAST(sum(b) AS BIGINT) AS b_score
FROM s GROUP BY team_a, team_b
