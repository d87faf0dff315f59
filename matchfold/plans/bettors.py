"""What bets tell beyond the per-match totals: stakes without a rate, and customers' sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchfold.functions import betting as B
from matchfold.operators.schema import KEY
from matchfold.operators.timeline import last_before
from matchfold.plans.reports import accepted_rows

PAUSE = "INTERVAL 30 MINUTES"
"""A customer's bet this long after the one before opens a new session."""


def restore_missing_rates(bets: DataFrame) -> DataFrame:
    """Per match, the amounts its totals lack because settled bets have no exchange rate.

    Each such bet takes the rate that its currency had last, or else the first one after it.
    ``unpriced`` counts bets in a currency that never has a rate; they add nothing.
    """
    known = bets.where("ActualRate IS NOT NULL AND NOT isnan(ActualRate)")
    rates = known.groupBy("Currency", B.as_tick_time("TransDate").alias("time")).agg(F.max("ActualRate").alias("rate"))
    first = rates.groupBy("Currency").agg(F.min_by("rate", "time").alias("first_rate"))
    lacking = accepted_rows(bets).where("ActualRate IS NULL").select(
        "Currency", B.as_tick_time("TransDate").alias("time"), F.lit(1).alias("is_bet"), KEY, "Actual_Stake", "Winlost")
    timeline = rates.withColumn("is_bet", F.lit(0)).unionByName(lacking, allowMissingColumns=True)
    placed = last_before(timeline, ["Currency"], ["time", "is_bet"], ["rate"]).where("is_bet = 1")
    priced = placed.join(first, "Currency", "left").withColumn("ActualRate", F.coalesce("last_rate", "first_rate"))
    return priced.groupBy(KEY).agg(
        F.count("*").alias("bets"),
        F.count_if(F.col("ActualRate").isNull()).alias("unpriced"),
        F.sum(B.turnover()).alias("TurnOver_SGD"),
        F.sum(B.house_winloss()).alias("Winlost_SGD"),
    )


def bettor_sessions(bets: DataFrame) -> DataFrame:
    """Unbroken runs of each customer's bets, with their length, bets, matches and stakes.

    All bets count, settled or not; a repeated bet counts once a session, with its largest
    stake.  A customer's bets are worked on hour by hour, so a very busy one is no single task.
    """
    placed = bets.groupBy("CustomerId", "TransDate", "BetId", KEY).agg(F.max(B.turnover()).alias("stake"))
    placed = placed.withColumn("time", B.as_tick_time("TransDate"))
    order = ["time", "BetId", KEY]
    paused = F.col("last_TransDate").isNull() | (F.col("TransDate") >= F.col("last_TransDate") + F.expr(PAUSE))
    opened = last_before(placed, ["CustomerId"], order, ["TransDate"]).withColumn("start", F.when(paused, F.col("TransDate")))
    runs = last_before(opened, ["CustomerId"], order, ["start"]).withColumn("started_at", F.coalesce("start", "last_start"))
    largest = Window.partitionBy("CustomerId", "started_at", "BetId").orderBy(F.desc("stake"))
    return runs.withColumn("counts", F.row_number().over(largest) == 1).groupBy("CustomerId", "started_at").agg(
        F.max("TransDate").alias("ended_at"),
        F.countDistinct("BetId").alias("bets"),
        F.countDistinct(KEY).alias("matches"),
        F.sum(F.when(F.col("counts"), F.col("stake")).otherwise(0.0)).alias("stake_SGD"),
    )
