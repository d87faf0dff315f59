WITH k AS (
  SELECT * FROM match_versions
  WHERE sportId IN (1, 2, 5, 8, 9, 10, 15) AND finalHomeScore IS NOT NULL AND finalAwayScore IS NOT NULL
),
latest AS (
  SELECT matchId, finalHomeScore || '-' || finalAwayScore AS latest_final FROM (
    SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn DESC NULLS LAST,
      finalHomeScore DESC, finalAwayScore DESC) AS rn FROM k) WHERE rn = 1
)
SELECT c.matchId, CAST(c.finals AS INTEGER) AS finals, l.latest_final
FROM (SELECT matchId, count(DISTINCT (finalHomeScore, finalAwayScore)) AS finals FROM k GROUP BY matchId) c
JOIN latest l ON c.matchId = l.matchId
WHERE c.finals >= 2
