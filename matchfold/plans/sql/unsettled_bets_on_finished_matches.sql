WITH latest AS (
  SELECT * FROM match_versions WHERE sportId IN (1, 2, 5, 8, 9, 10, 15)
  QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn DESC NULLS LAST,
    homeId DESC NULLS LAST, awayId DESC NULLS LAST, eventDate DESC NULLS LAST, kickOffTime DESC NULLS LAST,
    finalHomeScore DESC NULLS LAST, finalAwayScore DESC NULLS LAST, htHomeScore DESC NULLS LAST,
    htAwayScore DESC NULLS LAST, leagueId DESC NULLS LAST, sportId DESC NULLS LAST) = 1
),
open_bets AS (
  SELECT BetId FROM bet_rows GROUP BY BetId
  HAVING bool_or(Status = 'RUNNING') AND NOT coalesce(bool_or(Status <> 'RUNNING'), false)
),
named AS (
  SELECT b.*, coalesce(CAST(Actual_Stake AS DOUBLE), 0) * coalesce(ActualRate, 0) AS stake
  FROM bet_rows b JOIN open_bets USING (BetId) JOIN latest l ON l.matchId = b.MatchId
  WHERE l.finalHomeScore IS NOT NULL AND l.finalAwayScore IS NOT NULL
),
held AS (SELECT MatchId, BetId, max(stake) AS stake FROM named GROUP BY ALL)
SELECT MatchId, count(DISTINCT BetId) AS open_bets, count(DISTINCT CustomerId) AS customers, min(TransDate) AS oldest_bet,
  (SELECT sum(stake) FROM held h WHERE h.MatchId = n.MatchId) AS open_stake_SGD
FROM named n GROUP BY MatchId
