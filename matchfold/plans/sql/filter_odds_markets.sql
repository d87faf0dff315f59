SELECT * FROM odds_ticks WHERE betType IN (5, 11)
