"""Serve a table of queue deliveries: apply each announced feed object once, report outcomes.

The batch form of the queue-driven loader.  Deliveries are taken in order of
``received_at`` then ``message_id``; each ok record names an object by bucket and
decoded key; the first record naming an object that can be applied applies it, later
ones are skips.  The applied objects are folded into the stored table in that order
and written as a new version with the list of applied objects; the outcome of every
delivery, the failed ids per delivery batch and the dead letters are written beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.plans import fold as fold_plan
from matchfold.plans import notifications as N
from matchfold.plans import reductions as R
from matchfold.plans.sizing import dealt_by_rows
from matchfold.sources.snapshots import SnapshotStore, reliable_checkpoint


@dataclass
class ServeResult:
    outcomes: DataFrame
    table: DataFrame
    version: int


def serve_deliveries(spark: SparkSession, out_root: str, messages: DataFrame, objects: DataFrame,
                     bets: DataFrame, matches: DataFrame, ticks: DataFrame, base: DataFrame) -> ServeResult:
    root = out_root.rstrip("/")
    store = SnapshotStore(spark, f"{root}/table")
    with dealt_by_rows(bets, matches, ticks):
        bred = R.reduce_bets_by_file(bets, materialize=True)
        # One row per record; every output below reads these checks, so they are kept.
        checks = reliable_checkpoint(N.record_checks(messages, objects, bred.rejected))
        apps = N.first_applications(checks)
        outcomes = N.delivery_outcomes(apps)
        statuses = N.delivery_status(checks)
        outcomes.write.mode("errorifexists").parquet(f"{root}/outcomes")
        N.isolate_failures(statuses).write.mode("errorifexists").parquet(f"{root}/failures")
        statuses.where(F.col("failed") & (F.col("receive_count") >= N.DEAD_LETTER_AFTER)) \
            .write.mode("errorifexists").parquet(f"{root}/dead_letters")
        applied = N.applied_objects(apps).select("file_key", "route", "__arr")
        table = fold_plan.fold(base, fold_plan.object_deltas(applied, bets, matches, ticks, bets_reduction=bred))
        version = store.write(table, applied=applied.select("file_key"))
    return ServeResult(spark.read.parquet(f"{root}/outcomes"), store.read(version), version)
