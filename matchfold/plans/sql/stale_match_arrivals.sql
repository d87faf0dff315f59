WITH k AS (
  SELECT v.*, f.landed_at FROM match_versions v JOIN landed_files f ON v.file_key = f.file_key
  WHERE v.sportId IN (1, 2, 5, 8, 9, 10, 15)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY matchId ORDER BY modifiedOn DESC NULLS LAST,
      homeId DESC NULLS LAST, awayId DESC NULLS LAST, eventDate DESC NULLS LAST, kickOffTime DESC NULLS LAST,
      finalHomeScore DESC NULLS LAST, finalAwayScore DESC NULLS LAST, htHomeScore DESC NULLS LAST,
      htAwayScore DESC NULLS LAST, leagueId DESC NULLS LAST, sportId DESC NULLS LAST) AS rn_all,
    row_number() OVER (PARTITION BY matchId ORDER BY landed_at DESC, file_key DESC, modifiedOn DESC NULLS LAST,
      homeId DESC NULLS LAST, awayId DESC NULLS LAST, eventDate DESC NULLS LAST, kickOffTime DESC NULLS LAST,
      finalHomeScore DESC NULLS LAST, finalAwayScore DESC NULLS LAST, htHomeScore DESC NULLS LAST,
      htAwayScore DESC NULLS LAST, leagueId DESC NULLS LAST, sportId DESC NULLS LAST) AS rn_arr
  FROM k
)
SELECT a.matchId, a.file_key AS arrival_file, a.modifiedOn AS arrival_modified, e.modifiedOn AS latest_modified
FROM (SELECT * FROM ranked WHERE rn_arr = 1) a JOIN (SELECT * FROM ranked WHERE rn_all = 1) e ON a.matchId = e.matchId
WHERE a.modifiedOn IS DISTINCT FROM e.modifiedOn
