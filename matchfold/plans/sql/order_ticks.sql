SELECT * FROM odds_ticks
WHERE betType IN (5, 11)
  AND NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
  AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01)
ORDER BY matchId NULLS FIRST, modifiedOn NULLS FIRST, oddsId NULLS FIRST
