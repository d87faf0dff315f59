WITH latest AS (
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
  SELECT * FROM latest
),
games AS (SELECT *, FinalHomeScore - FinalAwayScore AS margin FROM latest WHERE HomeId <> AwayId AND MatchId IS NOT NULL),
sides AS (
  SELECT MatchId, EventDate, KickOffTime, HomeId AS team, margin FROM games
  UNION ALL SELECT MatchId, EventDate, KickOffTime, AwayId, -margin FROM games
),
last_five AS (
  SELECT g.MatchId, s.team, s.margin FROM games g JOIN sides s ON s.team IN (g.HomeId, g.AwayId) AND s.EventDate < g.EventDate AND s.margin IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY g.MatchId, s.team ORDER BY s.EventDate DESC, s.KickOffTime DESC, s.MatchId DESC) <= 5
),
form AS (
  SELECT MatchId, team, count(*) AS played, count(*) FILTER (margin > 0) AS wins, CAST(sum(margin) AS BIGINT) AS margin FROM last_five GROUP BY ALL
),
met AS (
  SELECT g.MatchId, count(*) AS meetings, count(*) FILTER (s.margin > 0) AS won
  FROM games g JOIN (
    SELECT HomeId AS a, AwayId AS b, EventDate, margin FROM games UNION ALL SELECT AwayId, HomeId, EventDate, -margin FROM games
  ) s ON s.a = g.HomeId AND s.b = g.AwayId AND s.EventDate < g.EventDate AND s.margin IS NOT NULL
  GROUP BY g.MatchId
),
quotes AS (
  SELECT g.MatchId, t.oddsId, t.odds1, t.odds2 FROM games g JOIN odds_ticks t ON t.matchId = g.MatchId AND t.modifiedOn < g.KickOffTime
  WHERE t.betType = 11 AND NOT (t.odds1 = 0.01 AND t.odds2 = 0.01)
  QUALIFY row_number() OVER (PARTITION BY g.MatchId ORDER BY t.modifiedOn DESC, t.oddsId DESC) = 1
),
staked AS (
  SELECT MatchId, count(*) AS bets, sum(stake) AS stake_SGD FROM (
    SELECT b.MatchId, b.BetId, max(coalesce(CAST(b.Actual_Stake AS DOUBLE), 0) * coalesce(b.ActualRate, 0)) AS stake
    FROM games g JOIN bet_rows b ON b.MatchId = g.MatchId AND strftime(b.TransDate, '%Y-%m-%d %H:%M:%S.%f') < g.KickOffTime
    GROUP BY ALL) GROUP BY MatchId
)
SELECT g.MatchId, coalesce(h.played, 0) AS home_played, coalesce(h.wins, 0) AS home_wins, coalesce(h.margin, 0) AS home_margin,
  coalesce(a.played, 0) AS away_played, coalesce(a.wins, 0) AS away_wins, coalesce(a.margin, 0) AS away_margin,
  coalesce(meetings, 0) AS meetings, coalesce(won, 0) AS meetings_won, q.oddsId AS last_quote, q.odds1, q.odds2,
  coalesce(bets, 0) AS bets, coalesce(stake_SGD, 0) AS stake_SGD
FROM games g
LEFT JOIN form h ON h.MatchId = g.MatchId AND h.team = g.HomeId
LEFT JOIN form a ON a.MatchId = g.MatchId AND a.team = g.AwayId
LEFT JOIN met ON met.MatchId = g.MatchId
LEFT JOIN quotes q ON q.MatchId = g.MatchId
LEFT JOIN staked s ON s.MatchId = g.MatchId
