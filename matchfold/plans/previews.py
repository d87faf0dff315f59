"""What was known of each match before its kick-off, for use as model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchfold.functions import betting as B
from matchfold.operators import filters
from matchfold.operators.schema import KEY
from matchfold.plans import reductions as R
from matchfold.plans.markets import TWO_WAY

FORM = 5
"""Number of earlier matches that make up a team's form."""


def _earlier_days(*keys: str):
    """All rows of earlier event days, where ``day`` numbers the days of a key."""
    return Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, -1)


def _team_form(games: DataFrame) -> DataFrame:
    """Per match and team, its last games on earlier days: number, wins and score difference."""
    sides = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(team).alias("team"), (F.col(own) - F.col(other)).alias("margin"))
        for side, team, own, other in (
            ("home", "HomeId", "FinalHomeScore", "FinalAwayScore"), ("away", "AwayId", "FinalAwayScore", "FinalHomeScore"))])
    order = ["EventDate", "KickOffTime", KEY]
    played = games.select(*order, F.inline(sides)).withColumns({
        "day": F.dense_rank().over(Window.partitionBy("team").orderBy("EventDate")), "scored": F.col("margin").isNotNull()})
    latest = Window.partitionBy("team", "scored").orderBy(*order).rowsBetween(1 - FORM, 0)
    form = F.struct(
        *order, F.count("*").over(latest).alias("played"), F.count_if(F.col("margin") > 0).over(latest).alias("wins"),
        F.sum("margin").over(latest).alias("margin"))
    known = F.max(F.when(F.col("scored"), F.col("form"))).over(_earlier_days("team"))
    told = played.withColumn("form", form).withColumn("known", known)
    return told.groupBy(KEY).agg(*[
        F.coalesce(F.max(F.when(F.col("side") == side, F.col(f"known.{value}"))), F.lit(0)).alias(f"{side}_{value}")
        for side in ("home", "away") for value in ("played", "wins", "margin")])


def _meetings(games: DataFrame) -> DataFrame:
    """Per match, earlier meetings of its two teams and how many its home team won."""
    won = F.when(F.col("FinalHomeScore") > F.col("FinalAwayScore"), F.col("HomeId")).when(
        F.col("FinalHomeScore") < F.col("FinalAwayScore"), F.col("AwayId"))
    pair = games.withColumns({"one": F.least("HomeId", "AwayId"), "two": F.greatest("HomeId", "AwayId"), "winner": won})
    pair = pair.withColumn("day", F.dense_rank().over(Window.partitionBy("one", "two").orderBy("EventDate")))
    before = _earlier_days("one", "two")
    wins = {team: F.count_if(F.col("winner") == F.col(team)).over(before) for team in ("one", "two")}
    scored = F.col("FinalHomeScore").isNotNull() & F.col("FinalAwayScore").isNotNull()
    return pair.withColumns({"meetings": F.count_if(scored).over(before), "one_won": wins["one"], "two_won": wins["two"]}).select(
        KEY, "meetings", F.when(F.col("HomeId") == F.col("one"), F.col("one_won")).otherwise(F.col("two_won")).alias("meetings_won"))


def match_preview(matches: DataFrame, ticks: DataFrame, bets: DataFrame) -> DataFrame:
    """Both teams' form, earlier meetings, last two-way price and bets so far, of every match.

    Only results of earlier days, and prices and bets before kick-off, are used.  A bet counts
    once, with its largest stake.  What isn't known is 0, and null for prices.
    """
    games = R.match_latest(matches).where("HomeId <> AwayId AND MatchId IS NOT NULL")
    starts = games.select(KEY, "KickOffTime")
    quotes = filters.kept_ticks(ticks).where(F.col("betType") == TWO_WAY).withColumnRenamed("matchId", KEY)
    quoted = quotes.join(starts, KEY).where("modifiedOn < KickOffTime").groupBy(KEY).agg(
        F.max_by(F.struct("oddsId", "odds1", "odds2"), F.struct("modifiedOn", "oddsId")).alias("quote"))
    early = bets.select(KEY, "BetId", B.as_tick_time("TransDate").alias("time"), B.turnover().alias("stake")).join(starts, KEY)
    # Dealt out by bet, so that no task holds all bets of the matches it joins.
    placed = early.where("time < KickOffTime").select(KEY, "BetId", "stake").repartition(KEY, "BetId")
    placed = placed.groupBy(KEY, "BetId").agg(F.max("stake").alias("stake"))
    staked = placed.groupBy(KEY).agg(F.count("*").alias("bets"), F.sum("stake").alias("stake_SGD"))
    known = starts.join(_team_form(games), KEY).join(_meetings(games), KEY).join(quoted, KEY, "left").join(staked, KEY, "left")
    return known.select(
        KEY, "home_played", "home_wins", "home_margin", "away_played", "away_wins", "away_margin", "meetings", "meetings_won",
        F.col("quote.oddsId").alias("last_quote"), "quote.odds1", "quote.odds2",
        F.coalesce("bets", F.lit(0)).alias("bets"), F.coalesce("stake_SGD", F.lit(0.0)).alias("stake_SGD"))
