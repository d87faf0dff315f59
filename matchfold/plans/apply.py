"""Apply landed objects to the stored table: one object, or every object in arrival order.

These are the jobs a data team schedules.  Each reads the newest complete version of
the table, computes the new table in one Spark plan, writes it as a new version
beside the one it read (plus the rejects and quarantine tables), and reports what it
read and wrote.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchfold.operators import merge
from matchfold.operators.schema import KEY, OLDEST_ODDS_COLUMNS
from matchfold.plans import fold as fold_plan
from matchfold.plans import reductions as R
from matchfold.plans.sizing import dealt_by_rows
from matchfold.sources.feeds import scan_feed
from matchfold.sources.snapshots import SnapshotStore

log = logging.getLogger(__name__)


def merge_bets_object(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Add one bets object's settled totals to ``state``; a rejected object changes nothing.

    Whether the object is rejected is one scalar, taken with a small aggregate.
    """
    red = R.reduce_bets_by_file(rows)
    if red.rejected.limit(1).count() > 0:
        return state
    delta = red.per_file.groupBy(KEY).agg(
        F.sum("TurnOver_SGD").alias("TurnOver_SGD"), F.sum("Winlost_SGD").alias("Winlost_SGD"))
    return merge.upsert_additive(state, delta)


def merge_match_object(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Overwrite ``state`` with the latest version per match of one object (non-null wins)."""
    return merge.upsert_validated(state, R.match_latest(rows))


def merge_odds_object(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Stack one object's odds summary on ``state``: oldest opening, newest closing quote."""
    return merge.upsert_by_recency(state, R.odds_summary(rows), prefer_oldest=OLDEST_ODDS_COLUMNS)


MERGERS = {"bets": merge_bets_object, "match_result": merge_match_object, "odds": merge_odds_object}


@dataclass
class ApplyReport:
    source: str
    feed: str
    target: str
    version: int


def apply_object(spark: SparkSession, store_root: str, initial_state: DataFrame, feed: str,
                 feed_table: DataFrame, file_key: str) -> tuple[DataFrame, ApplyReport]:
    """Apply one landed object to the newest version under ``store_root``.

    The state is the newest complete version, or ``initial_state`` when the store is
    empty.  The object's rows are checked for the columns its reduction reads.  The new
    table is written as the next version and read back.
    """
    store = SnapshotStore(spark, store_root)
    current = store.latest()
    state = initial_state if current is None else store.read(current)
    rows = scan_feed(feed_table, file_key, feed)
    merged = MERGERS[feed](state, rows)
    version = store.write(merged)
    report = ApplyReport(source=file_key, feed=feed, target=store.version_path(version), version=version)
    log.info("applied %s object %s -> %s", feed, file_key, report.target)
    return store.read(version), report


@dataclass
class FoldReport:
    table: DataFrame
    version: int
    target: str
    rejects_path: str
    quarantine_path: str


def consolidate(spark: SparkSession, out_root: str, base: DataFrame, objects: DataFrame,
                bets: DataFrame, matches: DataFrame, ticks: DataFrame) -> FoldReport:
    """Apply every landed feed object, in arrival order, to ``base`` and store the result.

    Writes, under ``out_root``: the new table version (``table``), the null-key rows of
    the base and of every delta (``rejects``), and every row of each rejected bets
    object (``quarantine``).
    """
    root = out_root.rstrip("/")
    store = SnapshotStore(spark, f"{root}/table")
    with dealt_by_rows(bets, matches, ticks):
        table, deltas = fold_plan.fold_objects(base, objects, bets, matches, ticks)
        rejects = fold_plan.null_key_rows(base, "state").unionByName(deltas.null_keys)
        rejects.write.mode("errorifexists").parquet(f"{root}/rejects")
        quarantine = bets.join(deltas.rejected.select("file_key"), "file_key", "left_semi")
        quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
        # Run metrics are counted while the table is written, without another job.
        metrics = Observation("head_to_head")
        observed = table.observe(
            metrics,
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("TurnOver_SGD").isNotNull()).alias("with_totals"),
            F.count_if(F.col("HomeId").isNotNull()).alias("with_match"),
            F.count_if(F.col("ModifiedOn").isNotNull()).alias("with_odds"),
        )
        version = store.write(observed)
    log.info("consolidated objects into %s version %d: %s", store.root, version, metrics.get)
    return FoldReport(store.read(version), version, store.version_path(version), f"{root}/rejects", f"{root}/quarantine")
