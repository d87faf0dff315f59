SELECT * FROM odds_ticks
WHERE NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
  AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01)
