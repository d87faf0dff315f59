SELECT oddsId, matchId,
       CASE WHEN liveIndicator = false THEN 'pre' WHEN liveIndicator = true THEN 'live' END AS phase
FROM odds_ticks
