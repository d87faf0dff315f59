"""Jobs with no reference SQL, checked against brute-force computations or error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from matchfold import jobs
from matchfold.operators.schema import TARGET_NAMES
from matchfold.plans import reports
from matchfold.plans import reductions as R
from tests import sequential_model as M


def _load(folder):
    return {n: M.load(os.path.join(folder, f"{n}.parquet"))
            for n in ["h2h_base", "bet_rows", "match_versions", "odds_ticks"]}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_event_time_fold_is_three_whole_feed_merges(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {r.MatchId: r.asDict() for r in jobs.head_to_head_event_time(spark, folder).collect()}
    t = _load(folder)
    state: dict = {}
    for r in sorted(t["h2h_base"], key=lambda r: [M._lowest_key(r[c]) for c in M.TARGET]):
        if r["MatchId"] is not None:
            state.setdefault(r["MatchId"], []).append({c: r[c] for c in TARGET_NAMES})
    by_file = M._by_file(t["bet_rows"])
    totals: dict = {}
    for rows in by_file.values():
        delta = M.bets_delta(rows)
        for k, (tt, w) in (delta or {}).items():
            a, b = totals.get(k, (0.0, 0.0))
            totals[k] = (a + tt, b + w)
    M.apply_bets(state, totals)
    M.apply_match(state, M.match_delta(t["match_versions"]))
    M.apply_odds(state, M.odds_delta(t["odds_ticks"]))
    assert set(got) == set(state)
    bad = [(k, c, got[k][c], w[c]) for k, (w,) in state.items() for c in TARGET_NAMES if not M.same(got[k][c], w[c])]
    assert not bad, bad[:10]


def test_approx_distinct_bettors_within_bounds(spark, sf01):
    bets = jobs.Lake(spark, sf01).bets
    approx = {r.MatchId: r.bettors for r in reports.approx_distinct_bettors_per_match(bets).collect()}
    rejected = R.rejected_bets_objects(bets).select("file_key")
    exact = {
        r.MatchId: r.n for r in R.settled_amounts(bets).join(rejected, "file_key", "left_anti")
        .groupBy("MatchId").agg(F.countDistinct("CustomerId").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for k, n in exact.items():
        limit = 1 if n < 20 else 0.05 * n
        assert abs(approx[k] - n) <= limit, (k, approx[k], n)


def test_approx_stake_quantiles_within_rank_bounds(spark, sf01):
    bets = jobs.Lake(spark, sf01).bets
    got = {r.SportId: r for r in reports.approx_stake_quantiles_by_sport(bets).collect()}
    rejected = R.rejected_bets_objects(bets).select("file_key")
    rows = (
        R.settled_amounts(bets).join(rejected, "file_key", "left_anti")
        .where(F.col("Actual_Stake").isNotNull() & F.col("ActualRate").isNotNull())
        .select("SportId", (F.col("Actual_Stake").cast("double") * F.col("ActualRate")).alias("v"))
        .collect()
    )
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.SportId, []).append(r.v)
    assert set(got) == set(groups)
    for sport, values in groups.items():
        values.sort()
        n = len(values)
        assert got[sport].bets == n
        for q, field in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[sport], field)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (sport, field, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (sport, field)


def test_snapshot_changes_against_brute_force(spark, sf001):
    lake = jobs.Lake(spark, sf001)
    changes = {r.MatchId: (r.change, r.changed_columns) for r in jobs.snapshot_changes(spark, sf001).collect()}
    from matchfold.plans import fold as fold_plan
    after, _ = fold_plan.fold_objects(lake.state, lake.objects, lake.bets, lake.matches, lake.ticks)
    before = {r.MatchId: r.asDict() for r in lake.state.collect() if r.MatchId is not None}
    want = {}
    for r in after.collect():
        if r.MatchId not in before:
            want[r.MatchId] = ("added", [])
            continue
        moved = [c for c in TARGET_NAMES if c != "MatchId" and not M.same(r[c], before[r.MatchId][c], rel=0)]
        if moved:
            want[r.MatchId] = ("changed", moved)
    assert changes == want


def test_top_matches_is_a_prefix_of_the_full_ranking(spark, sf01):
    full = jobs.bets_rollup(spark, sf01).where(F.col("MatchId").isNotNull()).orderBy(
        F.col("TurnOver_SGD").desc(), "MatchId").collect()
    top = jobs.top_matches_by_turnover(spark, sf01).orderBy("rank").collect()
    assert [r.MatchId for r in top] == [r.MatchId for r in full[:20]]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
