"""Sessions, missing rates, price bars and feeds refiled by event day, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from matchfold.jobs import Lake
from matchfold.plans import bettors, markets
from matchfold.plans import reductions as R
from matchfold.plans.refile import refile
from tests.builders import BETS_SCHEMA, T0, TICKS_SCHEMA, bet, tick
from tests.compare import assert_same_rows


def _placed(row: tuple, minutes: int, currency: str = "SGD") -> tuple:
    return (*row[:5], currency, *row[6:9], T0 + dt.timedelta(minutes=minutes), *row[10:])


def test_a_session_ends_after_half_an_hour_and_may_last_for_days(spark):
    long = [_placed(bet(1 + i % 2, 2, 1.0, "0", bet_id=i), 29 * i) for i in range(120)]
    repeated = _placed(bet(1, 5, 1.0, "0", bet_id=0), 29)
    later = _placed(bet(None, 3, None, "0", bet_id=900), 29 * 119 + 30)
    rows = bettors.bettor_sessions(spark.createDataFrame([later, *long, repeated, repeated], BETS_SCHEMA)).orderBy("started_at").collect()
    end = T0 + dt.timedelta(minutes=29 * 119)
    assert [tuple(r) for r in rows] == [(7, T0, end, 120, 2, 243.0), (7, end + dt.timedelta(minutes=30), end + dt.timedelta(minutes=30), 1, 0, 0.0)]


def test_bets_without_a_rate_take_the_last_or_else_the_first_one(spark):
    rows = [
        _placed(bet(1, 10, None, "4"), 0), _placed(bet(1, 10, None, "0"), 3000), _placed(bet(2, 10, None, "0"), 5, "XXX"),
        _placed(bet(3, 1, 2.0, "0", status="RUNNING"), 60), _placed(bet(3, 1, 3.0, "0"), 3000), _placed(bet(3, 1, float("nan"), "0"), 3000),
    ]
    got = bettors.restore_missing_rates(spark.createDataFrame(rows, BETS_SCHEMA)).orderBy("MatchId").collect()
    assert [tuple(r) for r in got] == [(1, 2, 0, 50.0, 42.0), (2, 1, 1, 0.0, 0.0)]


def test_quiet_hours_carry_the_last_price(spark):
    rows = [tick(1, 9, 11, True, 1.5, 10), tick(2, 9, 11, True, 1.9, 20), tick(2, 9, 11, True, 1.9, 20), tick(3, 9, 11, True, 1.2, 200),
            tick(4, 9, 11, True, None, 400), tick(5, 9, 11, True, 1.0, None)]
    bars = markets.odds_bars(spark.createDataFrame(rows, TICKS_SCHEMA)).where("selection = 'odds1'").orderBy("hour").collect()
    assert [(r.hour.hour, *tuple(r)[3:]) for r in bars] == [
        (0, 2, 1.5, 1.9, 1.5, 1.9), (1, 0, 1.9, 1.9, 1.9, 1.9), (2, 0, 1.9, 1.9, 1.9, 1.9), (3, 1, 1.2, 1.2, 1.2, 1.2)]


def test_refiled_feeds_give_the_same_results(spark, odd_dir, tmp_path):
    lake = Lake(spark, odd_dir)
    for feed, rows, reduce in (("bets", lake.bets, R.bets_rollup), ("odds", lake.ticks, R.odds_summary), ("match_result", lake.matches, R.match_latest)):
        written = refile(rows, feed, str(tmp_path))
        assert written.columns == [*rows.columns, "event_day"]
        assert_same_rows([tuple(r) for r in reduce(written).collect()], [tuple(r) for r in reduce(rows).collect()], feed)
        assert len(written.inputFiles()) <= 2 * written.select("event_day").distinct().count()
