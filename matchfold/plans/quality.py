"""Data-quality checks on the landed feeds and on what a consolidation run changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchfold.functions.objects import feed_route
from matchfold.operators import filters
from matchfold.operators.schema import KEY, TARGET_NAMES
from matchfold.plans import reductions as R
from matchfold.plans.fold import unique_state


def late_rows_by_file(ticks: DataFrame, matches: DataFrame) -> DataFrame:
    """Per odds / match-result object with a ``yyyyMMdd`` label: rows dated before the label.

    A row's date is the first ten characters of ``modifiedOn``; a null time is never late.
    """
    def per_feed(df: DataFrame, feed: str) -> DataFrame:
        label = F.to_date(F.col("day"), "yyyyMMdd")
        row_date = F.try_to_date(F.substring("modifiedOn", 1, 10))
        late = F.coalesce(row_date < label, F.lit(False))
        days = F.when(late, F.datediff(label, row_date))
        return (
            df.where(F.col("day").rlike("^[0-9]{8}$"))
            .groupBy("file_key", "day").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(late, 1)).alias("late_rows"),
                F.max(days).cast("int").alias("max_days_late"),
            )
            .select(F.lit(feed).alias("feed"), "file_key", "day", "rows", "late_rows", "max_days_late")
        )

    return per_feed(ticks, "odds").unionByName(per_feed(matches, "match_result"))


def _copies(df: DataFrame, feed: str) -> DataFrame:
    # Grouping treats null = null and NaN = NaN, which is what "exact copy" means here.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy("file_key").agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("__distinct"))
        .where(F.col("rows") > F.col("__distinct"))
        .select(F.lit(feed).alias("feed"), "file_key", "rows", (F.col("rows") - F.col("__distinct")).alias("extra_copies"))
    )


def duplicate_feed_rows(bets: DataFrame, ticks: DataFrame, matches: DataFrame) -> DataFrame:
    """Per feed object: rows that exactly copy another row of the same object."""
    return _copies(bets, "bets").unionByName(_copies(ticks, "odds")).unionByName(_copies(matches, "match_result"))


def restated_bets(bets: DataFrame) -> DataFrame:
    """Bets seen with two or more distinct statuses (exact text) across the feed.

    The status list per bet is bounded by the number of distinct status texts.
    """
    out = bets.groupBy("BetId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("Status")).alias("statuses"),
    )
    return out.where(F.size("statuses") >= 2)


def _version(cols: list[str]) -> Column:
    return F.struct(F.col("modifiedOn"), *[F.col(c) for c in cols])


def stale_match_arrivals(matches: DataFrame, objects: DataFrame) -> DataFrame:
    """Matches whose last-arriving object holds an older version than the newest published.

    Per (object, match) the latest version is taken first; the arrival choice is the
    one of the last object by landed_at then file_key, the event choice the latest
    over all objects.
    """
    fields = [f for f, _ in R.MATCH_FIELDS if f != "matchId"]
    kept = filters.filter_match_sports(matches)
    per_file = kept.groupBy("file_key", "matchId").agg(F.max(_version(fields)).alias("__v"))
    arrivals = objects.select("file_key", F.struct("landed_at", "file_key").alias("__arr"))
    with_arr = per_file.join(arrivals, "file_key", "inner")
    per_match = with_arr.groupBy("matchId").agg(
        F.max_by(F.struct(F.col("file_key"), F.col("__v")), F.col("__arr")).alias("__a"),
        F.max("__v").alias("__e"),
    )
    return (
        per_match.where(~F.col("__a.__v.modifiedOn").eqNullSafe(F.col("__e.modifiedOn")))
        .select(
            "matchId",
            F.col("__a.file_key").alias("arrival_file"),
            F.col("__a.__v.modifiedOn").alias("arrival_modified"),
            F.col("__e.modifiedOn").alias("latest_modified"),
        )
    )


def live_ticks_before_kickoff(ticks: DataFrame, matches: DataFrame) -> DataFrame:
    """Ticks flagged live but time-stamped before the match's kick-off (latest version)."""
    live = ticks.where((F.col("liveIndicator") == F.lit(True)) & F.col("modifiedOn").isNotNull()).select(
        "oddsId", "matchId", "modifiedOn")
    kick = R.match_latest(matches).where(F.col("KickOffTime").isNotNull()).select(
        F.col(KEY).alias("matchId"), "KickOffTime")
    early = live.join(kick, "matchId", "inner").where(F.substring("modifiedOn", 1, 19) < F.col("KickOffTime"))
    # Rows with one oddsId are exact copies, so any one of them stands for the tick.
    return early.dropDuplicates(["oddsId"]).select("oddsId", "matchId", "modifiedOn", "KickOffTime")


def feed_file_inventory(objects: DataFrame, bets: DataFrame, ticks: DataFrame, matches: DataFrame) -> DataFrame:
    """One line per landed object: route, arrival, rows and distinct matches it holds."""
    def counts(df: DataFrame, key: str, feed: str) -> DataFrame:
        return df.groupBy("file_key").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(key).alias("matches")
        ).withColumn("__feed", F.lit(feed))

    per_file = (
        counts(bets, "MatchId", "bets")
        .unionByName(counts(ticks, "matchId", "odds"))
        .unionByName(counts(matches, "matchId", "match_result"))
    )
    listed = objects.select("file_key", feed_route("file_key").alias("route"), "landed_at")
    joined = listed.join(
        per_file, (listed["file_key"] == per_file["file_key"]) & (listed["route"] == per_file["__feed"]), "left")
    is_feed = F.col("route").isin("bets", "odds", "match_result")
    return joined.select(
        listed["file_key"], "route", "landed_at",
        F.when(is_feed, F.coalesce(F.col("rows"), F.lit(0))).alias("rows"),
        F.when(is_feed, F.coalesce(F.col("matches"), F.lit(0))).alias("matches"),
    )


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Matches a consolidation run added or changed, with the columns that moved.

    Values compare exactly: null equals null and NaN equals NaN.
    """
    old = unique_state(before).select(*[F.col(c).alias(f"__o_{c}") for c in TARGET_NAMES])
    new = after.where(F.col(KEY).isNotNull())
    joined = new.join(old, new[KEY] == old[f"__o_{KEY}"], "left")
    others = [c for c in TARGET_NAMES if c != KEY]
    moved = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__o_{c}")), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    added = F.col(f"__o_{KEY}").isNull()
    out = joined.select(
        KEY,
        F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        F.when(added, F.array().cast("array<string>")).otherwise(moved).alias("changed_columns"),
    )
    return out.where((F.col("change") == "added") | (F.size("changed_columns") > 0))
