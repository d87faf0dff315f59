SELECT BetId, count(*) AS rows, list_sort(list_distinct(list(Status) FILTER (WHERE Status IS NOT NULL))) AS statuses
FROM bet_rows GROUP BY BetId
HAVING count(DISTINCT Status) >= 2
