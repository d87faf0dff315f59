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
)
SELECT r.MatchId, r.TurnOver_SGD, r.Winlost_SGD FROM rollup r
WHERE r.MatchId IS NOT NULL AND r.MatchId NOT IN (SELECT MatchId FROM latest WHERE MatchId IS NOT NULL)
