"""Randomised check: the one-plan fold equals applying objects one at a time.

Hundreds of independent matches share one run, each with its own random sequence of
odds, match-result and bets objects (late ticks, null times, equal times, null flags,
placeholders, bad amounts, empty objects), so a single Spark job covers many cases.
All values are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from matchfold.operators.schema import TARGET_NAMES, empty_from_schema
from matchfold.plans import fold as fold_plan
from tests import sequential_model as M
from tests.builders import BETS_SCHEMA, MATCH_SCHEMA, OBJECTS_SCHEMA, T0, TICKS_SCHEMA


def _time(rng):
    return None if rng.random() < 0.08 else (T0 + dt.timedelta(minutes=rng.randint(0, 30))).strftime(
        "%Y-%m-%d %H:%M:%S.%f")


def _price(rng):
    r = rng.random()
    return None if r < 0.1 else 0.01 if r < 0.25 else round(rng.uniform(1.01, 5), 3)


FEEDS = ["bets", "odds", "odds", "match_result", "settlement"]


def generate(seed=7, matches=300, objects=14, spread_seconds=5, repeats=1, feeds=FEEDS):
    rng = random.Random(seed)
    feeds = [rng.choice(feeds) for _ in range(objects)]
    keys = [f"lake/{f}/day=20260105/o{i:02d}.parquet" for i, f in enumerate(feeds)]
    listing = [(k, "b", 1, T0 + dt.timedelta(seconds=rng.randint(0, spread_seconds)), "e") for k in keys]
    bets, ticks, versions, base = [], [], [], []
    odds_id = 0
    for m in range(1, matches + 1):
        for _ in range(rng.choice([0, 0, 0, 1, 1, repeats])):
            row = {c: None for c in TARGET_NAMES}
            row.update(MatchId=m, BetType=rng.choice([5, 11, None]), FirstOdds1=_price(rng), LastOdds1=_price(rng),
                       FirstOddsId=rng.choice([None, 1]), HomeId=rng.choice([None, 3]),
                       FirstCom1=_price(rng), FinalHomeScore=rng.choice([None, 1, 2]),
                       TurnOver_SGD=rng.choice([None, 10.0, 20.0]), Winlost_SGD=rng.choice([None, -1.0]),
                       ModifiedOn=_time(rng))
            base.append(tuple(row[c] for c in TARGET_NAMES))
        for k, f in zip(keys, feeds):
            if rng.random() < 0.5:
                continue
            for _ in range(rng.randint(1, 3)):
                if f == "odds" or (f == "settlement" and rng.random() < 0.3):
                    odds_id += 1
                    ticks.append((odds_id, m, rng.choice([5, 11, 1, None]), rng.choice([True, False, None]),
                                  _price(rng), _price(rng), _price(rng), _price(rng), _price(rng), _time(rng),
                                  k, "20260105"))
                elif f == "match_result":
                    versions.append((m, rng.choice([1, 2, 3, None]), 4, rng.choice([None, 5, 6]), 7, "2026-01-06",
                                     "2026-01-06 12:00:00", None, None, rng.choice([None, 0, 1, 2]),
                                     rng.choice([None, 0, 1]), _time(rng), k, "20260105"))
                elif f == "bets":
                    winlost = rng.choice(["1", "0", None, "2.5"] * 10 + ["N/A"])
                    bets.append((m, m, rng.choice([1, 3, 5]), 1, rng.choice(["WON", "LOSE", "RUNNING"]), "SGD",
                                 Decimal(str(rng.randint(1, 50))), rng.choice([1.0, 0.5, None]), winlost, T0,
                                 k, "20260105"))
    return listing, bets, ticks, versions, base


ODDS_LATE = ["bets", "bets", "match_result", "match_result", "odds"]


@pytest.mark.parametrize("seed,spread,repeats,feeds", [
    (7, 5, 1, FEEDS), (11, 5 * 86400, 1, FEEDS), (31, 20 * 86400, 3, FEEDS),
    (37, 5, 3, ODDS_LATE), (43, 3 * 86400, 2, ODDS_LATE), (47, 5, 3, ["match_result"]), (53, 5, 2, ["bets", "match_result"]),
])
def test_fold_equals_object_by_object_model_on_random_sequences(spark, seed, spread, repeats, feeds):
    listing, bets, ticks, versions, base = generate(seed, objects=24, spread_seconds=spread, repeats=repeats, feeds=feeds)
    schema = empty_from_schema(spark).schema
    base_df = spark.createDataFrame(base, schema)
    table, _ = fold_plan.fold_objects(
        base_df, spark.createDataFrame(listing, OBJECTS_SCHEMA), spark.createDataFrame(bets, BETS_SCHEMA),
        spark.createDataFrame(versions, MATCH_SCHEMA), spark.createDataFrame(ticks, TICKS_SCHEMA))
    got = {r.MatchId: r.asDict() for r in table.collect()}

    def as_dicts(rows, sch):
        return [dict(zip(sch.fieldNames(), r)) for r in rows]

    model = M.consolidate(
        as_dicts(base, schema), as_dicts(listing, OBJECTS_SCHEMA), as_dicts(bets, BETS_SCHEMA),
        as_dicts(versions, MATCH_SCHEMA), as_dicts(ticks, TICKS_SCHEMA))
    want = {r["MatchId"]: r for r in model}
    assert set(got) == set(want)
    bad = [(k, c, got[k][c], w[c]) for k, w in want.items() for c in TARGET_NAMES if not M.same(got[k][c], w[c])]
    assert not bad, bad[:10]
