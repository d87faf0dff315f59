"""Business reports over the feeds: turnover by sport, league, bettor and match.

Every bets report follows the same shape: aggregate kept rows per (object, report
key), drop the objects that hold a bad amount, then combine the per-object partial
results per report key.  The short list of those objects comes from the raw feed, and the
join that removes them runs on pre-aggregated rows.  Approximate
measures use mergeable sketches (HLL for distinct counts, KLL for quantiles), so they
can be combined across objects in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchfold.functions.betting import not_placeholder
from matchfold.operators import filters
from matchfold.operators.schema import KEY
from matchfold.plans import reductions as R


def accepted_settled_by(bets: DataFrame, keys: Sequence[str | Column], extra: Sequence[Column] = ()) -> DataFrame:
    """Per (object, ``keys``): kept bets, turnover and house win/loss of accepted objects.

    ``extra`` adds aggregates computed in the same pass (for example a sketch).
    """
    per = R.settled_amounts(bets).groupBy("file_key", *keys).agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum("__turnover").alias("TurnOver_SGD"),
        F.sum("__winloss").alias("Winlost_SGD"),
        *extra,
    )
    return R.drop_rejected_objects(per, R.rejected_objects(bets))


def accepted_rows(bets: DataFrame) -> DataFrame:
    """Kept settled rows of accepted objects, without those of rejected objects."""
    return R.drop_rejected_objects(R.settled_amounts(bets), R.rejected_objects(bets))


def turnover_by_sport_day(bets: DataFrame) -> DataFrame:
    """Settled turnover and house win/loss per sport and calendar day the bet was placed."""
    per = accepted_settled_by(bets, ["SportId", F.to_date("TransDate").alias("bet_date")])
    return per.groupBy("SportId", "bet_date").agg(
        F.sum("bets").alias("bets"),
        F.sum("TurnOver_SGD").alias("TurnOver_SGD"),
        F.sum("Winlost_SGD").alias("Winlost_SGD"),
    )


def turnover_by_customer(bets: DataFrame) -> DataFrame:
    """Settled turnover and house win/loss per bettor, with the matches they bet on.

    Bettors are heavily skewed; the per-(object, bettor, match) partial aggregate keeps
    a heavy bettor's rows spread over the map tasks, and the distinct count of matches
    runs as a two-step aggregate.
    """
    per = accepted_settled_by(bets, ["CustomerId", KEY])
    return per.groupBy("CustomerId").agg(
        F.sum("bets").alias("bets"),
        F.countDistinct(KEY).alias("matches"),
        F.sum("TurnOver_SGD").alias("TurnOver_SGD"),
        F.sum("Winlost_SGD").alias("Winlost_SGD"),
    )


def turnover_by_league(bets: DataFrame, matches: DataFrame) -> DataFrame:
    """Settled turnover, house win/loss and margin per league of each match's latest version."""
    totals = R.bets_rollup(bets).where(F.col(KEY).isNotNull())
    leagues = R.match_latest(matches).select(KEY, "LeagueId")
    joined = totals.join(leagues, KEY, "left")
    out = joined.groupBy("LeagueId").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("TurnOver_SGD").alias("TurnOver_SGD"),
        F.sum("Winlost_SGD").alias("Winlost_SGD"),
    )
    return out.withColumn(
        "margin", F.when(F.col("TurnOver_SGD") != 0, F.col("Winlost_SGD") / F.col("TurnOver_SGD")))


def top_matches_by_turnover(bets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` matches with the highest settled turnover (ties by MatchId), ranked from 1.

    ``orderBy`` + ``limit`` runs as a distributed top-k; the rank is numbered over the
    ``k`` rows that remain.
    """
    top = (
        R.bets_rollup(bets).where(F.col(KEY).isNotNull())
        .orderBy(F.col("TurnOver_SGD").desc_nulls_last(), F.col(KEY).asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("TurnOver_SGD").desc_nulls_last(), F.col(KEY).asc()))
    return top.select(rank.cast("int").alias("rank"), KEY, "TurnOver_SGD", "Winlost_SGD")


def bets_without_match(bets: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches with settled bets but no kept match-result version."""
    totals = R.bets_rollup(bets).where(F.col(KEY).isNotNull())
    known = R.match_latest(matches).select(KEY)
    return totals.join(known, KEY, "left_anti").select(KEY, "TurnOver_SGD", "Winlost_SGD")


def score_corrections(matches: DataFrame) -> DataFrame:
    """Matches whose final score took two or more distinct values across versions."""
    kept = filters.filter_match_sports(matches).where(
        F.col("finalHomeScore").isNotNull() & F.col("finalAwayScore").isNotNull())
    pair = F.concat_ws("-", F.col("finalHomeScore").cast("string"), F.col("finalAwayScore").cast("string"))
    out = kept.groupBy("matchId").agg(
        F.countDistinct("finalHomeScore", "finalAwayScore").cast("int").alias("finals"),
        F.max_by(pair, F.struct("modifiedOn", "finalHomeScore", "finalAwayScore")).alias("latest_final"),
    )
    return out.where(F.col("finals") >= 2)


def team_pair_record(matches: DataFrame) -> DataFrame:
    """Record of every unordered pair of teams from each match's latest version."""
    latest = R.match_latest(matches).where(
        F.col("HomeId").isNotNull() & F.col("AwayId").isNotNull()
        & F.col("FinalHomeScore").isNotNull() & F.col("FinalAwayScore").isNotNull()
        & (F.col("HomeId") != F.col("AwayId"))
    )
    home_is_a = F.col("HomeId") < F.col("AwayId")
    a_score = F.when(home_is_a, F.col("FinalHomeScore")).otherwise(F.col("FinalAwayScore"))
    b_score = F.when(home_is_a, F.col("FinalAwayScore")).otherwise(F.col("FinalHomeScore"))
    sides = latest.select(
        F.least("HomeId", "AwayId").alias("team_a"), F.greatest("HomeId", "AwayId").alias("team_b"),
        a_score.alias("a"), b_score.alias("b"),
    )
    return sides.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("a") > F.col("b"), 1)).alias("a_wins"),
        F.count(F.when(F.col("b") > F.col("a"), 1)).alias("b_wins"),
        F.count(F.when(F.col("a") == F.col("b"), 1)).alias("draws"),
        F.sum("a").cast("bigint").alias("a_score"),
        F.sum("b").cast("bigint").alias("b_score"),
    )


def _positive(c: Column) -> Column:
    # Spark orders NaN above every number, so NaN > 0 is true; exclude it explicitly.
    return (c > 0) & ~F.isnan(c)


def closing_line_movement(ticks: DataFrame) -> DataFrame:
    """Relative move of each match's prices from the opening to the closing quote."""
    s = R.odds_summary(ticks).where(
        F.col(KEY).isNotNull() & _positive(F.col("FirstOdds1")) & _positive(F.col("LastOdds1")))
    move2 = F.when(_positive(F.col("FirstOdds2")) & _positive(F.col("LastOdds2")),
                   F.col("LastOdds2") / F.col("FirstOdds2") - 1)
    return s.select(KEY, "BetType", (F.col("LastOdds1") / F.col("FirstOdds1") - 1).alias("move1"), move2.alias("move2"))


def odds_tick_counts(ticks: DataFrame) -> DataFrame:
    """Ticks per (match, market, phase) over the raw feed, with placeholders and distinct ticks."""
    dropped = ~F.coalesce(not_placeholder(), F.lit(False))
    return ticks.groupBy("matchId", "betType", "liveIndicator").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.countDistinct("oddsId").alias("distinct_ticks"),
        F.count(F.when(dropped, 1)).alias("placeholders"),
        F.min("modifiedOn").alias("first_modified"),
        F.max("modifiedOn").alias("last_modified"),
    )


def feed_coverage(bets: DataFrame, matches: DataFrame, ticks: DataFrame) -> DataFrame:
    """Which feeds contribute to each match after their filters."""
    def keys(df: DataFrame, flag: str) -> DataFrame:
        return df.select(KEY).where(F.col(KEY).isNotNull()).select(
            KEY, *[F.lit(n == flag).alias(n) for n in ("has_bets", "has_match", "has_odds")])

    stacked = (
        keys(R.bets_rollup(bets), "has_bets")
        .unionByName(keys(R.match_latest(matches), "has_match"))
        .unionByName(keys(R.odds_summary(ticks), "has_odds"))
    )
    return stacked.groupBy(KEY).agg(
        F.max("has_bets").alias("has_bets"), F.max("has_match").alias("has_match"), F.max("has_odds").alias("has_odds"))


def approx_distinct_bettors_per_match(bets: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct bettors per match, from HLL sketches merged across objects.

    With ``lg_config_k`` 14 the relative standard error is about 0.8%, and small
    counts are exact.
    """
    per = accepted_settled_by(bets, [KEY], [F.hll_sketch_agg("CustomerId", lg_config_k).alias("__hll")])
    return per.groupBy(KEY).agg(
        F.hll_sketch_estimate(F.hll_union_agg("__hll", True)).alias("bettors"))


def approx_stake_quantiles_by_sport(bets: DataFrame, k: int = 4096) -> DataFrame:
    """Median, 90th and 99th percentile of settled stakes in SGD per sport.

    KLL sketches are built per (object, sport), objects with bad amounts are dropped,
    and the sketches are merged per sport; with ``k`` 4096 the rank error is far below
    1% of the group.  Returned values are stakes of the group.
    """
    amounts = R.settled_amounts(bets)
    stake = F.col("Actual_Stake").cast("double") * F.col("ActualRate")
    valid = F.col("Actual_Stake").isNotNull() & F.col("ActualRate").isNotNull()
    per = amounts.groupBy("file_key", "SportId").agg(
        F.count(F.when(valid, 1)).alias("bets"),
        F.kll_sketch_agg_double(F.when(valid, stake), F.lit(k)).alias("__kll"),
    )
    accepted = R.drop_rejected_objects(per, R.rejected_objects(bets)).where(F.col("bets") > 0)
    merged = accepted.groupBy("SportId").agg(
        F.sum("bets").alias("bets"), F.kll_merge_agg_double("__kll", F.lit(k)).alias("__kll"))
    q = F.kll_sketch_get_quantile_double
    return merged.select(
        "SportId", "bets",
        q("__kll", F.lit(0.5)).alias("p50"),
        q("__kll", F.lit(0.9)).alias("p90"),
        q("__kll", F.lit(0.99)).alias("p99"),
    )
