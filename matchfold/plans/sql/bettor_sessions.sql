WITH times AS (
  SELECT CustomerId, TransDate, coalesce(TransDate - lag(TransDate) OVER own >= INTERVAL 30 MINUTES, true) AS opens
  FROM (SELECT DISTINCT CustomerId, TransDate FROM bet_rows)
  WINDOW own AS (PARTITION BY CustomerId ORDER BY TransDate)
),
runs AS (
  SELECT CustomerId, TransDate, count(*) FILTER (opens) OVER (PARTITION BY CustomerId ORDER BY TransDate) AS run FROM times
),
placed AS (
  SELECT *, coalesce(CAST(Actual_Stake AS DOUBLE), 0) * coalesce(ActualRate, 0) AS stake
  FROM bet_rows JOIN runs USING (CustomerId, TransDate)
),
stakes AS (
  SELECT CustomerId, run, sum(stake) AS stake_SGD
  FROM (SELECT CustomerId, run, BetId, max(stake) AS stake FROM placed GROUP BY ALL) GROUP BY ALL
)
SELECT CustomerId, min(TransDate) AS started_at, max(TransDate) AS ended_at, count(DISTINCT BetId) AS bets,
  count(DISTINCT MatchId) AS matches, any_value(stake_SGD) AS stake_SGD
FROM placed JOIN stakes USING (CustomerId, run)
GROUP BY CustomerId, run
