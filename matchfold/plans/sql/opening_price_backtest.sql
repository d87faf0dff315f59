WITH kept AS (
  SELECT * FROM odds_ticks
  WHERE betType IN (5, 11)
    AND NOT (betType = 5 AND com1 = 0.01 AND comX = 0.01 AND com2 = 0.01)
    AND NOT (betType = 11 AND odds1 = 0.01 AND odds2 = 0.01)
),
latest AS (
  SELECT * FROM match_versions WHERE sportId IN (1, 2, 5, 8, 9, 10, 15)
  QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn DESC NULLS LAST,
    homeId DESC NULLS LAST, awayId DESC NULLS LAST, eventDate DESC NULLS LAST, kickOffTime DESC NULLS LAST,
    finalHomeScore DESC NULLS LAST, finalAwayScore DESC NULLS LAST, htHomeScore DESC NULLS LAST,
    htAwayScore DESC NULLS LAST, leagueId DESC NULLS LAST, sportId DESC NULLS LAST) = 1
),
opening AS (
  SELECT * FROM kept WHERE betType = 11 AND liveIndicator = false
  QUALIFY row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn NULLS FIRST, oddsId) = 1
),
offered AS (
  SELECT l.sportId, o.odds1 AS price, l.finalHomeScore > l.finalAwayScore AS won
  FROM opening o JOIN latest l USING (matchId) WHERE l.finalHomeScore <> l.finalAwayScore
  UNION ALL
  SELECT l.sportId, o.odds2, l.finalHomeScore < l.finalAwayScore
  FROM opening o JOIN latest l USING (matchId) WHERE l.finalHomeScore <> l.finalAwayScore
)
SELECT sportId AS SportId, CAST(floor(price) AS BIGINT) AS price_band, count(*) AS selections,
  count(*) FILTER (won) AS wins, count(*) FILTER (won) / count(*) AS hit_rate, avg(1 / price) AS implied_rate,
  (coalesce(sum(price) FILTER (won), 0) - count(*)) / count(*) AS return_rate
FROM offered WHERE isfinite(price) AND price > 1 GROUP BY ALL
