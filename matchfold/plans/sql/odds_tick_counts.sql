SELECT matchId, betType, liveIndicator, count(*) AS ticks, count(DISTINCT oddsId) AS distinct_ticks,
       count(*) FILTER (WHERE NOT coalesce(NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
                                  AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01), false)) AS placeholders,
       min(modifiedOn) AS first_modified, max(modifiedOn) AS last_modified
FROM odds_ticks GROUP BY matchId, betType, liveIndicator
