"""Properties that hold whatever the data: partitioning, unique keys, conserved totals."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from matchfold import jobs
from matchfold.plans import fold as fold_plan
from matchfold.plans import reductions as R
from matchfold.plans import reports
from tests.compare import assert_same_rows


def _fold_rows(spark, folder):
    lake = jobs.Lake(spark, folder)
    table, _ = fold_plan.fold_objects(lake.state, lake.objects, lake.bets, lake.matches, lake.ticks)
    return [tuple(r) for r in table.collect()]


def test_fold_does_not_depend_on_shuffle_partitioning(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _fold_rows(spark, odd_dir)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _fold_rows(spark, odd_dir)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert_same_rows(one, many, "partitioning")


def test_output_keys_are_unique(spark, sf01):
    lake = jobs.Lake(spark, sf01)
    table, _ = fold_plan.fold_objects(lake.state, lake.objects, lake.bets, lake.matches, lake.ticks)
    dupes = table.groupBy("MatchId").count().where((F.col("count") > 1) | F.col("MatchId").isNull()).count()
    assert dupes == 0
    for name in ("bets_rollup", "match_latest", "odds_summary"):
        df = getattr(jobs, name)(spark, sf01)
        assert df.count() == df.select("MatchId").distinct().count(), name


def test_turnover_is_conserved_across_rollups(spark, sf01):
    bets = jobs.Lake(spark, sf01).bets

    def total(df):
        return df.agg(F.sum("TurnOver_SGD"), F.sum("Winlost_SGD")).first()

    per_match = total(R.bets_rollup(bets))
    per_object = total(R.bets_file_rollup(bets))
    per_day = total(reports.turnover_by_sport_day(bets))
    per_customer = total(reports.turnover_by_customer(bets))
    for other in (per_object, per_day, per_customer):
        assert math.isclose(per_match[0], other[0], rel_tol=1e-9)
        assert math.isclose(per_match[1], other[1], rel_tol=1e-9)
