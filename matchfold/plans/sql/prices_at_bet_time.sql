WITH kept AS (
  SELECT * FROM odds_ticks
  WHERE betType IN (5, 11)
    AND NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
    AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01)
),
bets AS (
  SELECT BetId, MatchId, TransDate, strftime(TransDate, '%Y-%m-%d %H:%M:%S.%f') AS placed, row_number() OVER () AS n
  FROM bet_rows WHERE SportId IN (1, 2, 5, 8, 9, 10, 15) AND Status IN ('WON', 'LOSE', 'DRAW')
),
standing AS (
  SELECT b.n, k.* FROM bets b JOIN kept k ON k.matchId = b.MatchId AND k.modifiedOn <= b.placed
  QUALIFY row_number() OVER (PARTITION BY b.n, k.betType ORDER BY k.modifiedOn DESC, k.oddsId DESC) = 1
)
SELECT b.BetId, b.MatchId, b.TransDate, a.oddsId AS quote_1x2, a.com1, a.comX, a.com2,
  c.oddsId AS quote_two_way, c.odds1, c.odds2
FROM bets b
LEFT JOIN standing a ON a.n = b.n AND a.betType = 5
LEFT JOIN standing c ON c.n = b.n AND c.betType = 11
