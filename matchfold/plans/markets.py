"""Prices of single markets: quotes, suspensions, prices bets were placed at, and a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchfold.functions.betting import as_tick_time, covered_market, not_placeholder
from matchfold.operators import filters
from matchfold.operators.schema import KEY
from matchfold.operators.timeline import last_before
from matchfold.plans import reductions as R

THREE_WAY, TWO_WAY = 5, 11
PRICES = {"odds1": TWO_WAY, "odds2": TWO_WAY, "com1": THREE_WAY, "comX": THREE_WAY, "com2": THREE_WAY}
"""The price columns of a tick, and the market in which each one counts."""
TICK_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}\z"


def odds_market_summary(ticks: DataFrame) -> DataFrame:
    """Opening pre-match quote, closing live quote and last update per match and market."""
    return R.odds_summary(ticks.withColumn("__market", F.col("betType")), by=["__market"]).select(*R.ODDS_OUTPUT)


def market_suspensions(ticks: DataFrame) -> DataFrame:
    """Runs of placeholder quotes in each market, and when a real quote followed.

    All ticks after one real quote, up to and with the next, share that quote as the last
    one before them.  So a run is one group, and its real quote is the one that ends it.
    """
    timed = ticks.where(covered_market() & F.col("matchId").isNotNull() & F.col("modifiedOn").isNotNull())
    is_open = F.coalesce(not_placeholder(), F.lit(False))
    at = F.struct("modifiedOn", "oddsId")
    marked = timed.select("matchId", "betType", "modifiedOn", "oddsId", F.when(is_open, at).alias("quote")).dropDuplicates(["oddsId"])
    runs = last_before(marked, ["matchId", "betType"], ["modifiedOn", "oddsId"], ["quote"])
    closed = F.col("quote").isNull()
    return runs.groupBy("matchId", "betType", "last_quote").agg(
        F.min(F.when(closed, at)).alias("first"),
        F.min("quote.modifiedOn").alias("resumed_at"),
        F.count(F.when(closed, 1)).alias("ticks"),
    ).where("ticks > 0").select(
        F.col("first.oddsId").alias("first_tick"), "matchId", "betType",
        F.col("first.modifiedOn").alias("suspended_at"), "resumed_at", "ticks",
    )


def prices_at_bet_time(bets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each settled bet with the quotes that stood in both markets when it was placed.

    Bets and quotes of a match form one timeline; a quote of the same moment stands already.
    """
    placed = filters.filter_settled_bets(bets).select(
        "BetId", KEY, "TransDate", as_tick_time("TransDate").alias("time"), F.lit(1).alias("is_bet"))
    three_way = F.when(F.col("betType") == THREE_WAY, F.struct("oddsId", "com1", "comX", "com2"))
    two_way = F.when(F.col("betType") == TWO_WAY, F.struct("oddsId", "odds1", "odds2"))
    quotes = filters.kept_ticks(ticks).where("matchId IS NOT NULL AND modifiedOn IS NOT NULL").select(
        F.col("matchId").alias(KEY), F.col("modifiedOn").alias("time"), F.lit(0).alias("is_bet"),
        "oddsId", three_way.alias("three_way"), two_way.alias("two_way"))
    timeline = quotes.unionByName(placed, allowMissingColumns=True)
    known = last_before(timeline, [KEY], ["time", "is_bet", "oddsId"], ["three_way", "two_way"]).where("is_bet = 1")
    return known.select(
        "BetId", KEY, "TransDate",
        F.col("last_three_way.oddsId").alias("quote_1x2"), "last_three_way.com1", "last_three_way.comX", "last_three_way.com2",
        F.col("last_two_way.oddsId").alias("quote_two_way"), "last_two_way.odds1", "last_two_way.odds2",
    )


def opening_price_backtest(ticks: DataFrame, matches: DataFrame) -> DataFrame:
    """Hit rate, implied rate and return of opening two-way prices, per sport and whole price.

    Every match with a winner offers its home and its away side, each at its opening price.
    """
    opening = odds_market_summary(ticks.where(F.col("betType") == TWO_WAY)).select(KEY, "FirstOdds1", "FirstOdds2")
    decided = R.match_latest(matches).where("FinalHomeScore <> FinalAwayScore").select(
        KEY, "SportId", (F.col("FinalHomeScore") > F.col("FinalAwayScore")).alias("home_won"))
    sides = F.array(
        F.struct(F.col("FirstOdds1").alias("price"), F.col("home_won").alias("won")),
        F.struct(F.col("FirstOdds2").alias("price"), (~F.col("home_won")).alias("won")),
    )
    offered = opening.join(decided, KEY).select("SportId", F.inline(sides))
    finite = offered.where((F.col("price") > 1) & (F.col("price") < float("inf")))  # NaN sorts above infinity
    total = finite.groupBy("SportId", F.floor("price").alias("price_band")).agg(
        F.count("*").alias("selections"),
        F.count(F.when(F.col("won"), 1)).alias("wins"),
        F.avg(1 / F.col("price")).alias("implied_rate"),
        F.sum(F.when(F.col("won"), F.col("price")).otherwise(0.0)).alias("paid"),
    )
    return total.select(
        "SportId", "price_band", "selections", "wins", (F.col("wins") / F.col("selections")).alias("hit_rate"), "implied_rate",
        ((F.col("paid") - F.col("selections")) / F.col("selections")).alias("return_rate"),
    )


def odds_bars(ticks: DataFrame) -> DataFrame:
    """Hourly open, high, low and close of every price of a match, quiet hours included.

    Ticks are reduced to hours first.  Each hour then fills the quiet ones up to the next with
    its close, so a long series takes a row per hour with prices, not per tick.  Ticks without
    a match or a proper time are left out.
    """
    timed = filters.kept_ticks(ticks).where(
        F.col("matchId").isNotNull() & F.col("modifiedOn").rlike(TICK_TIME) & F.expr("try_cast(modifiedOn AS timestamp_ntz)").isNotNull())
    offered = F.array(*[
        F.struct(F.lit(name).alias("selection"), F.when(F.col("betType") == market, F.col(name)).alias("price"))
        for name, market in PRICES.items()])
    prices = timed.dropDuplicates(["oddsId"]).select("matchId", "modifiedOn", "oddsId", F.inline(offered))
    at = F.struct("modifiedOn", "oddsId")
    hour = F.concat(F.substring("modifiedOn", 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    traded = prices.where("price IS NOT NULL AND NOT isnan(price)").groupBy("matchId", "selection", hour.alias("hour")).agg(
        F.count("*").alias("ticks"), F.min_by("price", at).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", at).alias("close"))
    until = F.coalesce(F.lead("hour").over(Window.partitionBy("matchId", "selection").orderBy("hour")) - F.expr("INTERVAL 1 HOUR"), "hour")
    filled = traded.withColumn("until", until).withColumn("at", F.explode(F.expr("sequence(hour, until, INTERVAL 1 HOUR)")))
    own = F.col("at") == F.col("hour")
    return filled.select(
        "matchId", "selection", F.col("at").alias("hour"), F.when(own, F.col("ticks")).otherwise(0).alias("ticks"),
        *[F.when(own, F.col(c)).otherwise(F.col("close")).alias(c) for c in ("open", "high", "low")], "close")
