"""Bets that distort the per-match totals or hold up money: counted twice, or never settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchfold.functions import betting as B
from matchfold.operators.schema import KEY
from matchfold.plans import reductions as R
from matchfold.plans.reports import accepted_rows


def double_counted_bets(bets: DataFrame, objects: DataFrame) -> DataFrame:
    """Per match, the rows and amounts by which its totals exceed one settlement per bet.

    The last settlement to land is the one that is due.  Equal rows are counted first, so
    copies of a row travel as one.
    """
    values = ["Status", KEY, "Actual_Stake", "ActualRate", "Winlost"]
    counted = accepted_rows(bets).groupBy("BetId", "file_key", *values).agg(F.count("*").alias("copies"))
    landed = counted.join(objects.select("file_key", "landed_at"), "file_key", "left")
    last_first = Window.partitionBy("BetId").orderBy(*[F.desc_nulls_last(c) for c in ["landed_at", "file_key", *values]])
    due = F.when(F.row_number().over(last_first) == 1, 1).otherwise(0)
    surplus = landed.withColumn("surplus", F.col("copies") - due).where("surplus > 0")
    return surplus.groupBy(KEY).agg(
        F.sum("surplus").alias("surplus_rows"),
        F.sum(F.col("surplus") * B.turnover()).alias("TurnOver_SGD"),
        F.sum(F.col("surplus") * B.house_winloss()).alias("Winlost_SGD"),
    )


def unsettled_bets_on_finished_matches(bets: DataFrame, matches: DataFrame) -> DataFrame:
    """Finished matches with bets that are still running in the feed, and the stake held up.

    A bet's stake on a match is the largest of its rows, as the feed repeats rows.
    """
    running = F.col("Status") == "RUNNING"
    reduced = bets.groupBy("BetId", KEY, "CustomerId").agg(
        F.max(F.coalesce(running, F.lit(False))).alias("runs"),
        F.max(F.coalesce(~running, F.lit(False))).alias("ended"),
        F.min("TransDate").alias("placed"),
        F.max(B.turnover()).alias("stake"),
    )
    bet = Window.partitionBy("BetId")
    still_open = reduced.withColumns({"runs": F.max("runs").over(bet), "ended": F.max("ended").over(bet)}).where("runs AND NOT ended")
    finished = R.match_latest(matches).where("FinalHomeScore IS NOT NULL AND FinalAwayScore IS NOT NULL").select(KEY)
    largest = Window.partitionBy("BetId", KEY).orderBy(F.desc("stake"))
    held = still_open.join(finished, KEY).withColumn("counts", F.row_number().over(largest) == 1)
    return held.groupBy(KEY).agg(
        F.countDistinct("BetId").alias("open_bets"),
        F.countDistinct("CustomerId").alias("customers"),
        F.min("placed").alias("oldest_bet"),
        F.sum(F.when(F.col("counts"), F.col("stake")).otherwise(0.0)).alias("open_stake_SGD"),
    )
