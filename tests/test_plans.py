"""Plan shape: filters reach the scans, nothing runs in Python, merges join once."""

from __future__ import annotations

import re

import pytest

from matchfold import jobs
from matchfold.plans import reductions as R


def _rollup_plan(spark, folder):
    """The bets rollup as a plan (the job itself checkpoints the reduced rows first)."""
    return R.bets_rollup(jobs.Lake(spark, folder).bets)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "bets_rollup", "match_latest", "odds_summary", "upsert_additive", "upsert_by_recency", "upsert_validated",
    "turnover_by_customer", "classify_notifications", "retry_dead_letter", "head_to_head_event_time",
    "approx_distinct_bettors_per_match", "approx_stake_quantiles_by_sport", "duplicate_feed_rows",
])
def test_no_python_in_the_plan(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan, (name, marker)


def test_rollup_filters_reach_the_scan(spark, sf001):
    assert "In(SportId" in _plan(_rollup_plan(spark, sf001))


@pytest.mark.parametrize("name,pushed", [
    ("filter_settled_bets", "In(Status"),
    ("match_latest", "In(sportId"),
    ("odds_summary", "In(betType"),
    ("scan_day_partitions", "GreaterThanOrEqual(day"),
    ("scan_feed", "EqualTo(file_key"),
])
def test_filters_reach_the_scan(spark, sf001, name, pushed):
    assert pushed in _plan(getattr(jobs, name)(spark, sf001))


def test_no_task_gathers_a_whole_object(spark, sf001):
    from matchfold.plans import reports
    bets = jobs.Lake(spark, sf001).bets
    for table in (R.bets_rollup(bets), R.bets_file_rollup(bets), reports.turnover_by_customer(bets), reports.accepted_rows(bets)):
        assert "Window" not in _plan(table)


def test_the_list_of_rejected_objects_reads_no_amount_but_the_checked_one(spark, sf001):
    scans = [line for line in _plan(_rollup_plan(spark, sf001)).splitlines() if "bet_rows.parquet" in line]
    assert len(scans) == 2 and sum("Actual_Stake" not in scan for scan in scans) == 1


def test_projection_is_pruned_at_the_scan(spark, sf001):
    plan = _plan(_rollup_plan(spark, sf001))
    assert "CustomerId" not in plan and "TransDate" not in plan


def test_bets_are_summed_without_sorting_them(spark, sf001):
    """The fold has far more bets rows than matches, so a sort of them would fill a task's memory."""
    sums = [line for line in _plan(jobs.head_to_head_event_time(spark, sf001)).splitlines() if "partial_sum(TurnOver_SGD" in line]
    assert sums and not any("SortAggregate" in line for line in sums)


def test_earlier_bets_are_dealt_out_by_bet(spark, sf001):
    """A match may draw many of all bets, also where its start isn't sent to every task."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.match_preview(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"hashpartitioning\(MatchId#\d+L?, BetId#\d+L?", plan)
