"""Fold many landed objects, in arrival order, into the per-match table in one plan.

Applying objects one at a time (reduce, merge, rewrite the table) is what the merge
policies describe, but a driver loop of joins does not scale.  Because every policy
is decided per match and per column, the sequential result can be computed at once:

* each object is reduced to one row per match (a partial aggregate per object);
* the reduced rows of each feed and the feed's columns of the stored table (in the first
  position) are aggregated by ``MatchId``, and the three results are joined;
* each column is resolved by an aggregate over the arrival position ``arr``:

  - totals (additive): the sum of the stored value and every delta; null only when
    no accepted bets object arrived at or after the match first appeared, because
    each bets object, even an empty one, turns null totals into 0;
  - match columns (overwrite with non-null): the last non-null value by arrival;
  - odds columns (recency): a row is *late* when its ``ModifiedOn`` is below the
    greatest ``ModifiedOn`` of the match's earlier rows (a null time is late unless
    no earlier row has a time).  Newest columns take the last non-null value of a
    row that is not late, oldest columns the last non-null value of a late row;
    without one, either takes the first non-null value by arrival.

That rule equals applying the recency merge object by object, where the stored
``ModifiedOn`` is the running maximum and a tie goes to the incoming object.

A stored table may repeat a ``MatchId``.  Those rows stay apart, and each takes every bets
and match-result delta, until the first odds object merges them.  They are brought to that
point first (see ``merge_repeated_rows``) and then folded like any other match.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchfold.functions.objects import feed_route
from matchfold.operators import ordered
from matchfold.operators.schema import (
    KEY,
    MATCH_COLUMNS,
    NEWEST_ODDS_COLUMNS,
    ODDS_COLUMNS,
    OLDEST_ODDS_COLUMNS,
    TARGET_COLUMNS,
    TARGET_NAMES,
    TOTAL_COLUMNS,
    validate_and_order,
)
from matchfold.plans import reductions as R
from matchfold.sources.snapshots import at_once, reliable_checkpoint

ARR = "__arr"


# An arrival position is a struct of the arrival time in microseconds since 1970 and the
# rank among the objects of that microsecond; structs compare field by field.
BASE_TIME = -(2 ** 63)
_EPOCH = dt.datetime(1970, 1, 1)


def position(time: Column, rank: Column) -> Column:
    """The position of ``rank`` among what arrived at ``time``, in microseconds."""
    return F.struct(time.cast("bigint").alias("at"), rank.cast("bigint").alias("rank"))


def positions(df: DataFrame, time_col: str, tie_cols: list[str]) -> DataFrame:
    """``df`` with ``__arr``: its position in order of ``time_col`` then ``tie_cols``.

    The rank among equal times is a window partitioned by the time, so no step
    gathers the whole input in one task.
    """
    rank = F.row_number().over(Window.partitionBy(time_col).orderBy(*tie_cols)) - 1
    time = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(time_col).cast("timestamp_ntz"))
    known = F.when(F.col(time_col).isNull(), F.raise_error(F.lit("an arrival time is null")).cast("bigint")).otherwise(time)
    return df.withColumn(ARR, position(known, rank))


def arrival_order(objects: DataFrame) -> DataFrame:
    """Feed objects with their route and arrival position (landed_at, then file_key).

    The stored table takes the smallest position, so its row always comes first.
    """
    feeds = (
        objects.select("file_key", "landed_at")
        .withColumn("route", feed_route("file_key"))
        .where(F.col("route").isin("bets", "odds", "match_result"))
    )
    return positions(feeds, "landed_at", ["file_key"])


def base_position() -> Column:
    return position(F.lit(BASE_TIME), F.lit(0))


@dataclass
class Deltas:
    """Reduced feed rows with an arrival position, ready to be folded."""

    bets: DataFrame        # MatchId, __arr, TurnOver_SGD, Winlost_SGD
    match: DataFrame       # MatchId, __arr, the ten match columns
    odds: DataFrame        # MatchId, __arr, the fourteen odds columns
    bets_marks: DataFrame  # __arr of every accepted bets object, rows or not
    odds_marks: DataFrame  # __arr of every odds object, rows or not
    rejected: DataFrame    # file_key, bad_rows of rejected bets objects
    null_keys: DataFrame   # rows of any delta with a null MatchId (see null_key_rows)


def null_key_rows(df: DataFrame, feed: str) -> DataFrame:
    """The rows of ``df`` with a null ``MatchId``, for the rejects table.

    Columns: ``feed``, ``file_key`` (null when ``df`` has none), then the 27 target
    columns, typed, null where ``df`` lacks them.
    """
    present = set(df.columns)
    file_key = "`file_key`" if "file_key" in present else "CAST(NULL AS STRING)"
    exprs = [f"'{feed}' AS feed", f"{file_key} AS file_key"] + [
        f"CAST(`{n}` AS {t.simpleString()}) AS `{n}`" if n in present
        else f"CAST(NULL AS {t.simpleString()}) AS `{n}`"
        for n, t in TARGET_COLUMNS
    ]
    return df.where(F.col(KEY).isNull()).selectExpr(*exprs)


def object_deltas(arrivals: DataFrame, bets: DataFrame, matches: DataFrame, ticks: DataFrame,
                  materialize: bool = True, bets_reduction: R.BetsReduction | None = None) -> Deltas:
    """Reduce every feed object in ``arrivals`` to one row per match and attach its position.

    ``arrivals`` holds ``file_key``, ``route`` and the position ``__arr`` of each object
    to apply (see ``arrival_order``).  Only rows whose object routes to their own feed
    are used.  The joins attach the position to already-reduced rows, never to raw
    feed rows.  With ``materialize`` the reduced rows are checkpointed: the fold, the
    rejects and the quarantine all read them, and the lineage back to the raw feeds is
    cut.  A bets reduction computed elsewhere can be passed in and is reused.
    """
    def of_route(route: str) -> DataFrame:
        return arrivals.where(F.col("route") == route).select("file_key", ARR)

    def keep(df: DataFrame) -> DataFrame:
        return reliable_checkpoint(df) if materialize else df

    bred, match_delta, odds_delta = at_once(arrivals.sparkSession, [
        lambda: bets_reduction or R.reduce_bets_by_file(bets, materialize=materialize),
        lambda: keep(R.match_file_latest(matches).join(of_route("match_result"), "file_key", "inner")),
        lambda: keep(R.odds_file_summary(ticks).join(of_route("odds"), "file_key", "inner")),
    ])
    bets_files = of_route("bets")
    bets_delta = bred.per_file.join(bets_files, "file_key", "inner")
    marks = bets_files.join(bred.rejected.select("file_key"), "file_key", "left_anti").select(ARR)

    null_keys = (
        null_key_rows(bets_delta, "bets")
        .unionByName(null_key_rows(match_delta, "match_result"))
        .unionByName(null_key_rows(odds_delta, "odds"))
    )
    return Deltas(
        bets=bets_delta.select(KEY, ARR, "TurnOver_SGD", "Winlost_SGD"),
        match=match_delta.select(KEY, ARR, *MATCH_COLUMNS),
        odds=odds_delta.select(KEY, ARR, *[c for c in R.ODDS_OUTPUT if c != KEY]),
        bets_marks=marks,
        odds_marks=of_route("odds").select(ARR),
        rejected=bred.rejected,
        null_keys=null_keys,
    )


def unique_state(base: DataFrame) -> DataFrame:
    """The stored table with one row per non-null ``MatchId``, for comparisons with it.

    Of rows that repeat a key, the one with the greatest ``ModifiedOn`` (then the greatest
    values in target order, nulls lowest) is taken.
    """
    checked = validate_and_order(base).select(*TARGET_NAMES).where(F.col(KEY).isNotNull())
    others = [c for c in TARGET_NAMES if c not in (KEY, "ModifiedOn")]
    picked = ordered.latest_per_key(checked, [KEY], "ModifiedOn", ["ModifiedOn", *others])
    return picked.select(*TARGET_NAMES)


def merge_repeated_rows(rows: DataFrame, keys: DataFrame, deltas: Deltas, merge: bool = True) -> tuple[DataFrame, Deltas]:
    """Stored rows that repeat a ``MatchId`` as the first odds object leaves them: one per match.

    Also returns the deltas that are still to be applied.  ``keys`` lists the repeated keys.
    Until that object, each row takes the same deltas: match columns are overwritten, totals
    are added.  The object's own delta then joins the rows, and each column takes its oldest
    or newest non-null value.  At equal times the row greater in the stored columns is the
    later one, and the delta comes after both.  Without an odds object all deltas are
    applied, and with ``merge`` off the rows then stay apart.
    """
    first_odds = deltas.odds_marks.agg(F.min(ARR)).scalar()
    early = F.coalesce(F.col(ARR) < first_odds, F.lit(True))
    keys = keys.withColumn("__again", F.lit(True))

    changed = deltas.match.where(early).unionByName(deltas.bets.where(early), allowMissingColumns=True)
    newest = [ordered.newest_non_null(c, F.col(ARR)).alias(f"__{c}") for c in MATCH_COLUMNS]
    changes = changed.join(keys, KEY, "left_semi").groupBy(KEY).agg(*newest, *[F.sum(c).alias(f"__{c}") for c in TOTAL_COLUMNS])
    counted = deltas.bets_marks.where(early).agg(F.count("*")).scalar() > 0
    settled = {c: F.coalesce(f"__{c}", c) for c in MATCH_COLUMNS} | {
        c: F.when(counted, F.coalesce(c, F.lit(0.0)) + F.coalesce(f"__{c}", F.lit(0.0))).otherwise(F.col(c)) for c in TOTAL_COLUMNS}
    stored = rows.withColumn("__stored", F.struct(*TARGET_NAMES)).join(changes, KEY, "left").withColumns(settled)

    def left_over(df: DataFrame) -> DataFrame:
        return df.join(keys, KEY, "left").where(F.col("__again").isNull() | (F.col(ARR) > first_odds)).drop("__again")

    rest = replace(deltas, bets=left_over(deltas.bets), match=left_over(deltas.match), odds=left_over(deltas.odds))
    if not merge:
        return stored.select(*TARGET_NAMES), rest
    incoming = deltas.odds.where(F.col(ARR) == first_odds).join(keys, KEY, "left_semi").drop(ARR).withColumn("__incoming", F.lit(True))
    stacked = stored.select(*TARGET_NAMES, "__stored").withColumn("__incoming", F.lit(False)).unionByName(incoming, allowMissingColumns=True)
    return _by_recency(stacked, ordered.ordering("ModifiedOn", "__incoming", "__stored")), rest


def _by_recency(rows: DataFrame, order: Column) -> DataFrame:
    """One row per match with the oldest or newest non-null value of each column."""
    chosen = [(ordered.oldest_non_null if c in OLDEST_ODDS_COLUMNS else ordered.newest_non_null)(c, order).alias(c) for c in TARGET_NAMES if c != KEY]
    return rows.groupBy(KEY).agg(*chosen).select(*TARGET_NAMES)


def one_row_per_match(table: DataFrame) -> DataFrame:
    """A folded table in which repeated stored rows may still wait for an odds object, merged."""
    if table.groupBy(KEY).count().where("count > 1").isEmpty():
        return table
    return _by_recency(table, ordered.ordering("ModifiedOn", *[c for c in TARGET_NAMES if c != "ModifiedOn"]))


def _with_stored(stored: DataFrame, delta: DataFrame, columns: list[str]) -> DataFrame:
    """``MatchId``, the position and ``columns`` of the stored rows and of a feed's delta."""
    types = dict(TARGET_COLUMNS)
    exprs = [f"CAST(`{c}` AS {types[c].simpleString()}) AS `{c}`" for c in (KEY, *columns)] + [f"`{ARR}`"]
    return stored.selectExpr(*exprs).unionByName(delta.selectExpr(*exprs)).where(F.col(KEY).isNotNull())


def _per_match(rows: DataFrame, exprs: list[str]) -> DataFrame:
    return rows.groupBy(KEY).agg(*[F.expr(e) for e in exprs])


def _newest_values() -> list[str]:
    """The last non-null value by arrival of each match column, as SQL."""
    return [f"max_by(`{c}`, CASE WHEN `{c}` IS NOT NULL THEN `{ARR}` END) AS `{c}`" for c in MATCH_COLUMNS]


def _settled_odds() -> list[str]:
    """The value of each odds column, as SQL."""
    return [
        f"coalesce(max_by(`{c}`, CASE WHEN `{c}` IS NOT NULL AND {late} THEN `{ARR}` END), "
        f"min_by(`{c}`, CASE WHEN `{c}` IS NOT NULL THEN `{ARR}` END)) AS `{c}`"
        for cols, late in ((NEWEST_ODDS_COLUMNS, "NOT __late"), (OLDEST_ODDS_COLUMNS, "__late")) for c in cols
    ]


# Width of one arrival bucket: a day in microseconds.  The running maximum is computed
# per (match, bucket) with a carry-in from earlier buckets, so a match that appears
# in every object is spread over one task per day instead of one task overall.
BUCKET_WIDTH = 86_400_000_000


def flag_late_rows(rows: DataFrame) -> DataFrame:
    """Add ``__late``: the row's ModifiedOn is below the greatest of the match's earlier rows.

    A null ModifiedOn is late unless no earlier row has one.  The running maximum is
    split by arrival bucket: the maximum of each (match, bucket), a carry-in over the
    few buckets of a match, then a window inside each (match, bucket).
    """
    bucketed = rows.withColumn("__b", F.expr(f"`{ARR}`.at div {BUCKET_WIDTH}"))
    per_bucket = bucketed.groupBy(KEY, "__b").agg(F.max("ModifiedOn").alias("__bm"))
    before_bucket = Window.partitionBy(KEY).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(KEY, "__b", F.max("__bm").over(before_bucket).alias("__carry"))
    within = Window.partitionBy(KEY, "__b").orderBy(ARR).rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(carry, [KEY, "__b"], "left")
    prev_max = F.greatest(F.col("__carry"), F.max("ModifiedOn").over(within))
    late = prev_max.isNotNull() & (F.col("ModifiedOn").isNull() | (F.col("ModifiedOn") < prev_max))
    return joined.withColumn("__late", late).drop("__b", "__carry")


def fold(base: DataFrame, deltas: Deltas, merge_repeats: bool = True) -> DataFrame:
    """The per-match table after applying every delta, in arrival order, to ``base``.

    Stored rows that repeat a ``MatchId`` are merged, if not by an odds object then at the
    end.  With ``merge_repeats`` off they wait for an odds object, which a later call may
    bring.

    Rows with a null ``MatchId`` (in the base or a delta) are left out; the caller
    keeps them aside.  Each feed is aggregated by ``MatchId`` in its own columns: the many
    bets rows are summed as they are read, and no task sorts them with the columns of the
    other feeds.  The aggregates are written as SQL expressions, so building the plan
    takes a few calls into the JVM rather than thousands.
    """
    stored = validate_and_order(base).select(*TARGET_NAMES).where(F.col(KEY).isNotNull())
    repeated = stored.groupBy(KEY).count().where("count > 1").select(KEY)
    apart = None
    if not repeated.isEmpty():  # seldom, so the plan for it is left out otherwise
        repeated = reliable_checkpoint(repeated)
        merge = merge_repeats or not deltas.odds_marks.isEmpty()
        rows, deltas = merge_repeated_rows(stored.join(repeated, KEY, "left_semi"), repeated, deltas, merge)
        stored = stored.join(repeated, KEY, "left_anti")
        if merge:
            stored = stored.unionByName(rows)
        else:
            apart = rows
    stored = stored.withColumn(ARR, base_position())
    odds = _per_match(
        flag_late_rows(_with_stored(stored, deltas.odds, ODDS_COLUMNS)),
        [*_settled_odds(), f"min(`{ARR}`) AS __first_odds"])
    match = _per_match(_with_stored(stored, deltas.match, MATCH_COLUMNS), [*_newest_values(), f"min(`{ARR}`) AS __first_match"])
    # A match with a bets row has met a bets object, so the position of that row isn't needed.
    bets = _with_stored(stored, deltas.bets, TOTAL_COLUMNS).withColumn("__bet", F.col(ARR) > base_position())
    bets = _per_match(bets, [*(f"sum(`{c}`) AS `{c}`" for c in TOTAL_COLUMNS), "max(__bet) AS __bet"])

    last_bets = deltas.bets_marks.agg(F.max(ARR)).scalar()
    met = F.col("__bet") | (last_bets >= F.least("__first_odds", "__first_match"))
    merged = odds.join(match, KEY, "full").join(bets, KEY, "full").withColumn("__zero_filled", F.coalesce(met, F.lit(False)))
    totals = [
        f"CASE WHEN __zero_filled THEN coalesce(`{c}`, 0D) ELSE `{c}` END AS `{c}`" if c in TOTAL_COLUMNS
        else f"`{c}`"
        for c in TARGET_NAMES
    ]
    table = merged.selectExpr(*totals)
    return table if apart is None else table.unionByName(apart)


def fold_objects(base: DataFrame, objects: DataFrame, bets: DataFrame, matches: DataFrame,
                 ticks: DataFrame) -> tuple[DataFrame, Deltas]:
    """Apply every landed bets, odds and match-result object, in order of ``landed_at``
    then ``file_key``, to ``base``.  Returns the table and the deltas (for the rejects
    and quarantine outputs)."""
    deltas = object_deltas(arrival_order(objects), bets, matches, ticks)
    return fold(base, deltas), deltas


def event_time_deltas(bets: DataFrame, matches: DataFrame, ticks: DataFrame) -> Deltas:
    """Whole-feed deltas applied as three objects: bets, then match results, then odds."""
    def at(p: int) -> Column:
        return position(F.lit(p), F.lit(0))

    bred = R.reduce_bets_by_file(bets)
    bets_total = bred.per_file.groupBy(KEY).agg(
        F.sum("TurnOver_SGD").alias("TurnOver_SGD"), F.sum("Winlost_SGD").alias("Winlost_SGD"))
    spark = bets.sparkSession
    marks = spark.range(1).select(at(1).alias(ARR))
    match_delta = R.match_latest(matches).withColumn(ARR, at(2))
    odds_delta = R.odds_summary(ticks).withColumn(ARR, at(3))
    null_keys = (
        null_key_rows(bets_total, "bets")
        .unionByName(null_key_rows(match_delta, "match_result"))
        .unionByName(null_key_rows(odds_delta, "odds"))
    )
    return Deltas(
        bets=bets_total.withColumn(ARR, at(1)),
        match=match_delta.select(KEY, ARR, *MATCH_COLUMNS),
        odds=odds_delta.select(KEY, ARR, *[c for c in R.ODDS_OUTPUT if c != KEY]),
        bets_marks=marks,
        odds_marks=spark.range(1).select(at(3).alias(ARR)),
        rejected=bred.rejected,
        null_keys=null_keys,
    )
