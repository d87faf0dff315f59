"""Rollups kept by the state store: restarts, late rows and faulty objects."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchfold.plans import reductions as R
from matchfold.sources.feeds import FEED_SCHEMAS
from matchfold.streaming import rollups
from tests.compare import assert_same_rows


def _object(spark, root, key, feed, rows, drop=()):
    """Write an object file of made-up rows."""
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(spark.createDataFrame(rows, FEED_SCHEMAS[feed]).drop(*drop).toArrow(), path)


def _bet(match, stake, back, status="WON", sport=1):
    return (1, match, sport, 7, status, "SGD", Decimal(stake), 2.0, back, datetime(2026, 1, 1))


def _tick(match, tick, live, price, at):
    return (tick, match, 11, live, price, price + 1, None, None, None, at)


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def _run(spark, tmp_path, feed, per_trigger=1):
    objects = rollups.landed_objects(spark, str(tmp_path / "lake"), feed, per_trigger)
    _finish(rollups.stream_rollup(objects, feed, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    return rollups.read_rollup(spark, feed, str(tmp_path / "out")), objects


def test_bets_add_up_over_restarts_and_faulty_objects_are_listed(spark, tmp_path):
    lake = str(tmp_path / "lake")
    _object(spark, lake, "x/bets/day=1/a.parquet", "bets", [_bet(1, 10, "4"), _bet(2, 5, None), _bet(1, 9, "1", "OPEN")])
    _object(spark, lake, "x/bets/day=1/bad.parquet", "bets", [_bet(1, 10, "4"), _bet(2, 5, "1,5")])
    _object(spark, lake, "x/bets/day=1/short.parquet", "bets", [_bet(1, 10, "4")], drop=["Winlost"])
    with open(f"{lake}/x/bets/day=1/torn.parquet", "wb") as out:
        out.write(b"made up for this test, not Parquet")
    got, _ = _run(spark, tmp_path, "bets")
    assert sorted(map(tuple, got.collect())) == [(1, 20.0, 12.0), (2, 10.0, 10.0)]

    # Text that is no number does no harm in a bet that isn't counted.
    _object(spark, lake, "x/bets/day=2/b.parquet", "bets", [_bet(1, 1, "1e0"), _bet(3, 1, "-1"), _bet(3, 1, "?", sport=3)])
    got, objects = _run(spark, tmp_path, "bets")
    assert sorted(map(tuple, got.collect())) == [(1, 22.0, 12.0), (2, 10.0, 10.0), (3, 2.0, 4.0)]

    _finish(rollups.stream_faulty_objects(objects, str(tmp_path / "faulty"), str(tmp_path / "faulty-ckpt")))
    faults = {r.file_key.rsplit("/")[-1]: r.fault for r in spark.read.parquet(str(tmp_path / "faulty")).collect()}
    assert faults.keys() == {"bad.parquet", "short.parquet", "torn.parquet"}
    assert faults["bad.parquet"] == "bad amounts: 1, such as 1,5"
    assert faults["short.parquet"] == "missing column: Winlost"


def test_a_late_tick_replaces_the_opening_quote_only_if_it_is_earlier(spark, tmp_path):
    lake = str(tmp_path / "lake")
    days = [
        [_tick(1, 5, False, 1.5, "2026-01-02"), _tick(1, 6, True, 1.6, "2026-01-05"), _tick(2, 1, None, 3.0, None)],
        [_tick(1, 4, False, 1.4, "2026-01-01"), _tick(1, 7, True, 1.7, "2026-01-04"), _tick(2, 2, True, 0.5, None)],
    ]
    for number, rows in enumerate(days):
        _object(spark, lake, f"x/odds/day={number}/a.parquet", "odds", rows)
        got, _ = _run(spark, tmp_path, "odds")
    row = got.where("MatchId = 1").first()
    assert (row.FirstOddsId, row.LastOddsId, row.FirstOdds1, row.LastOdds1) == (4, 6, 1.4, 1.6)
    want = R.odds_summary(spark.createDataFrame(days[0] + days[1], FEED_SCHEMAS["odds"]))
    assert got.columns == want.columns
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "odds")


@pytest.mark.parametrize("feed", ["bets", "match_result", "odds"])
def test_no_objects_give_an_empty_rollup(spark, tmp_path, feed):
    assert rollups.read_rollup(spark, feed, str(tmp_path / "none")).count() == 0


def test_a_new_checkpoint_for_old_output_is_refused(spark, tmp_path):
    _object(spark, str(tmp_path / "lake"), "x/bets/a.parquet", "bets", [_bet(1, 10, "4")])
    _, objects = _run(spark, tmp_path, "bets")
    with pytest.raises(RuntimeError):
        rollups.stream_rollup(objects, "bets", str(tmp_path / "out"), str(tmp_path / "other"))
    listed = str(tmp_path / "faulty")
    _finish(rollups.stream_faulty_objects(objects, listed, str(tmp_path / "one")))
    with pytest.raises(RuntimeError):
        rollups.stream_faulty_objects(objects, listed, str(tmp_path / "two"))
