"""The one-plan fold equals applying objects one at a time (brute-force model)."""

from __future__ import annotations

import os

import pytest

from matchfold.jobs import Lake
from matchfold.operators.schema import TARGET_NAMES, empty_from_schema
from matchfold.plans import fold as fold_plan
from tests import sequential_model as M


def _compare(spark_rows, model_rows):
    got = {r["MatchId"]: r.asDict() for r in spark_rows}
    want = {r["MatchId"]: r for r in model_rows}
    assert set(got) == set(want)
    bad = []
    for k, w in want.items():
        g = got[k]
        for c in TARGET_NAMES:
            if not M.same(g[c], M.none(w[c])):
                bad.append((k, c, g[c], w[c]))
    assert not bad, bad[:10]


def _tables(folder):
    def path(n):
        return os.path.join(folder, f"{n}.parquet")
    return {n: M.load(path(n)) for n in ["h2h_base", "landed_files", "bet_rows", "match_versions", "odds_ticks"]}


@pytest.mark.parametrize("which", ["sf001", "odd_dir", "sf01"])
def test_fold_matches_sequential_model(spark, which, request):
    folder = request.getfixturevalue(which)
    lake = Lake(spark, folder)
    table, _ = fold_plan.fold_objects(lake.state, lake.objects, lake.bets, lake.matches, lake.ticks)
    t = _tables(folder)
    model = M.consolidate(t["h2h_base"], t["landed_files"], t["bet_rows"], t["match_versions"], t["odds_ticks"])
    _compare(table.collect(), model)


def test_fold_from_empty_matches_model(spark, sf001):
    lake = Lake(spark, sf001)
    table, _ = fold_plan.fold_objects(empty_from_schema(spark), lake.objects, lake.bets, lake.matches, lake.ticks)
    t = _tables(sf001)
    model = M.consolidate([], t["landed_files"], t["bet_rows"], t["match_versions"], t["odds_ticks"])
    _compare(table.collect(), model)
