SELECT * FROM odds_ticks WHERE day >= '20260201' AND day <= '20260207'
