"""Worked cases of the reductions and merge policies on tiny hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from matchfold.operators.schema import TARGET_NAMES, empty_from_schema, validate_and_order
from matchfold.plans import fold as fold_plan
from matchfold.plans import reductions as R
from tests.builders import (
    BETS_SCHEMA, MATCH_SCHEMA, OBJECTS_SCHEMA, TICKS_SCHEMA, bet, landed, t, tick, version,
)


def one(df, key="MatchId", value=1):
    rows = df.where(F.col(key) == value).collect()
    assert len(rows) == 1
    return rows[0]


def test_bets_rollup_counts_settled_rows_only(spark):
    rows = [bet(1, 100, 2.0, "150"), bet(1, 50, 1.0, None, "LOSE"), bet(1, 10, None, "5", "DRAW"),
            bet(1, 999, 1.0, "0", "VOID"), bet(1, 5, 1.0, "1", "won"), bet(1, 5, 1.0, "1", sport=3)]
    r = one(R.bets_rollup(spark.createDataFrame(rows, BETS_SCHEMA)))
    assert r.TurnOver_SGD == 250.0
    assert r.Winlost_SGD == -50.0


def test_bad_amount_rejects_the_whole_object(spark):
    rows = [bet(1, 100, 2.0, "150", file_key="a"), bet(1, 10, 1.0, "1,250.00", file_key="a"),
            bet(1, 10, 1.0, "N/A", "RUNNING", file_key="b"), bet(1, 7, 1.0, "2", file_key="b")]
    df = spark.createDataFrame(rows, BETS_SCHEMA)
    assert [r.file_key for r in R.rejected_bets_objects(df).collect()] == ["a"]
    r = one(R.bets_rollup(df))
    assert r.TurnOver_SGD == 7.0


def test_match_latest_keeps_nulls_of_the_latest_version(spark):
    rows = [version(1, 1, final_home=1, final_away=0), version(1, 2)]
    r = one(R.match_latest(spark.createDataFrame(rows, MATCH_SCHEMA)))
    assert r.FinalHomeScore is None


def test_odds_summary_first_pre_last_live(spark):
    rows = [tick(1, 1, 11, False, 1.5, 1), tick(2, 1, 5, False, 1.6, 2), tick(3, 1, 5, True, 1.9, 3)]
    r = one(R.odds_summary(spark.createDataFrame(rows, TICKS_SCHEMA)))
    assert (r.BetType, r.FirstOddsId, r.FirstOdds1, r.LastOddsId, r.LastOdds1) == (11, 1, 1.5, 3, 1.9)
    assert r.ModifiedOn == t(3)


def test_opening_price_null_is_zero_and_keeps_its_id(spark):
    rows = [tick(1, 1, 5, False, None, 1), tick(2, 1, 5, False, 1.6, 2)]
    r = one(R.odds_summary(spark.createDataFrame(rows, TICKS_SCHEMA)))
    assert (r.FirstOddsId, r.FirstOdds1) == (1, 0.0)


def test_pre_match_only_gives_zero_closing_prices(spark):
    r = one(R.odds_summary(spark.createDataFrame([tick(1, 1, 5, False, 1.6, 1)], TICKS_SCHEMA)))
    assert r.LastOddsId is None
    assert (r.LastOdds1, r.LastOdds2, r.LastCom1, r.LastCom2, r.LastComx) == (0.0,) * 5


def test_nan_price_stays_nan(spark):
    r = one(R.odds_summary(spark.createDataFrame([tick(1, 1, 5, False, float("nan"), 1)], TICKS_SCHEMA)))
    assert r.FirstOdds1 != r.FirstOdds1


def test_placeholder_rules_follow_three_valued_logic(spark):
    # (com1, comX, com2) for type 5 ticks
    cases = [(0.01, 0.01, 0.01), (None, 0.01, 0.01), (None, None, None), (None, 2.0, 0.01), (0.01, 0.01, 0.02)]
    rows = [tick(i, 1, 5, False, 1.0, i, com1=c1, comx=cx, com2=c2) for i, (c1, cx, c2) in enumerate(cases)]
    rows.append(tick(10, 1, 11, False, 0.01, 10, odds2=0.01))
    rows.append(tick(11, 1, 11, False, 0.01, 11, odds2=0.02))
    from matchfold.operators.filters import drop_placeholder_quotes
    kept = sorted(r.oddsId for r in drop_placeholder_quotes(spark.createDataFrame(rows, TICKS_SCHEMA)).collect())
    assert kept == [3, 4, 11]


def _state(spark, rows):
    return spark.createDataFrame(rows, validate_and_order(empty_from_schema(spark)).schema)


def _row(**values):
    return tuple(values.get(c) for c in TARGET_NAMES)


def test_validate_and_order_errors(spark):
    good = empty_from_schema(spark)
    with pytest.raises(ValueError):
        validate_and_order(good.drop("BetType"))
    with pytest.raises(TypeError):
        validate_and_order(good.withColumn("BetType", F.col("BetType").cast("int")))
    with pytest.raises(ValueError):
        validate_and_order(good.withColumn("extra", F.lit(1)), allow_extras=False)
    out = validate_and_order(good.withColumn("extra", F.lit(1)).select("extra", *reversed(TARGET_NAMES)))
    assert out.columns == TARGET_NAMES + ["extra"]


# ---------------------------------------------------------------- arrival-order fold


def _fold(spark, objects, bets=(), ticks=(), versions=(), base=None):
    base = base if base is not None else empty_from_schema(spark)
    table, _ = fold_plan.fold_objects(
        base, spark.createDataFrame(objects, OBJECTS_SCHEMA), spark.createDataFrame(list(bets), BETS_SCHEMA),
        spark.createDataFrame(list(versions), MATCH_SCHEMA), spark.createDataFrame(list(ticks), TICKS_SCHEMA))
    return {r.MatchId: r for r in table.collect()}


def test_late_odds_object_sets_the_opening_price(spark):
    keys = [f"lake/odds/day=20260105/{n}.parquet" for n in "abc"]
    ticks = [tick(1, 1, 5, False, 1.1, 1, keys[0]), tick(3, 1, 5, False, 1.3, 3, keys[1]),
             tick(2, 1, 5, False, 1.2, 2, keys[2])]
    out = _fold(spark, [landed(k, i) for i, k in enumerate(keys)], ticks=ticks)
    assert out[1].FirstOdds1 == 1.2
    assert out[1].ModifiedOn == t(3)


def test_pre_match_only_object_zeroes_closing_prices_but_keeps_the_id(spark):
    keys = ["lake/odds/d/a.parquet", "lake/odds/d/b.parquet"]
    ticks = [tick(3, 1, 5, True, 1.9, 1, keys[0]), tick(4, 1, 5, False, 1.5, 2, keys[1])]
    out = _fold(spark, [landed(keys[0], 0), landed(keys[1], 1)], ticks=ticks)
    assert (out[1].LastOddsId, out[1].LastOdds1) == (3, 0.0)
    # The live-only object already set FirstOdds1 to 0 (a real value); only the id was null.
    assert (out[1].FirstOddsId, out[1].FirstOdds1) == (4, 0.0)


def test_market_is_newest_across_objects(spark):
    keys = ["lake/odds/d/a.parquet", "lake/odds/d/b.parquet"]
    ticks = [tick(1, 1, 5, False, 1.5, 1, keys[0]), tick(2, 1, 11, False, 1.6, 2, keys[1])]
    out = _fold(spark, [landed(keys[0], 0), landed(keys[1], 1)], ticks=ticks)
    assert out[1].BetType == 11


def test_match_data_is_last_arrival_and_null_never_erases(spark):
    keys = ["lake/match_result/d/a.parquet", "lake/match_result/d/b.parquet", "lake/match_result/d/c.parquet"]
    versions = [version(1, 2, final_home=2, file_key=keys[0]), version(1, 1, final_home=1, file_key=keys[1]),
                version(1, 3, file_key=keys[2])]
    out = _fold(spark, [landed(k, i) for i, k in enumerate(keys)], versions=versions)
    assert out[1].FinalHomeScore == 1


def test_empty_bets_object_zero_fills_earlier_matches_only(spark):
    keys = ["lake/odds/d/a.parquet", "lake/bets/d/empty.parquet", "lake/odds/d/b.parquet"]
    ticks = [tick(1, 1, 5, False, 1.5, 1, keys[0]), tick(2, 2, 5, False, 1.5, 1, keys[2])]
    out = _fold(spark, [landed(k, i) for i, k in enumerate(keys)], ticks=ticks)
    assert out[1].TurnOver_SGD == 0.0
    assert out[2].TurnOver_SGD is None


def test_rejected_bets_object_changes_nothing(spark):
    keys = ["lake/odds/d/a.parquet", "lake/bets/d/bad.parquet"]
    out = _fold(spark, [landed(k, i) for i, k in enumerate(keys)],
                ticks=[tick(1, 1, 5, False, 1.5, 1, keys[0])],
                bets=[bet(1, 10, 1.0, "N/A", file_key=keys[1])])
    assert out[1].TurnOver_SGD is None


def test_null_keys_are_left_out(spark):
    keys = ["lake/bets/d/a.parquet"]
    out = _fold(spark, [landed(keys[0], 0)], bets=[bet(None, 10, 1.0, "1", file_key=keys[0]),
                                                   bet(5, 10, 1.0, "1", file_key=keys[0])])
    assert set(out) == {5}


def test_other_routes_are_ignored(spark):
    keys = ["lake/settlement/d/a.parquet"]
    out = _fold(spark, [landed(keys[0], 0)], bets=[bet(5, 10, 1.0, "1", file_key=keys[0])])
    assert out == {}


def test_schema_of_the_fold_is_the_target(spark):
    base = empty_from_schema(spark)
    table, _ = fold_plan.fold_objects(
        base, spark.createDataFrame([], OBJECTS_SCHEMA), spark.createDataFrame([], BETS_SCHEMA),
        spark.createDataFrame([], MATCH_SCHEMA), spark.createDataFrame([], TICKS_SCHEMA))
    assert [(f.name, f.dataType) for f in table.schema.fields] == [
        (f.name, f.dataType) for f in empty_from_schema(spark).schema.fields]
    assert isinstance(table.schema["MatchId"].dataType, T.LongType)


def test_positions_keep_exact_order_among_any_number_of_ties(spark):
    import datetime as dt
    from matchfold.plans.fold import ARR, positions
    at = dt.datetime(2026, 1, 5, 12, 0, 0)
    rows = [(f"k{i:04d}", at) for i in range(5)] + [("a", at + dt.timedelta(microseconds=1)), ("z", at - dt.timedelta(days=400))]
    df = spark.createDataFrame(rows, "file_key string, landed_at timestamp_ntz")
    got = [r.file_key for r in positions(df, "landed_at", ["file_key"]).orderBy(ARR).collect()]
    assert got == ["z", "k0000", "k0001", "k0002", "k0003", "k0004", "a"]
    crowd = spark.createDataFrame([(f"k{i:05d}", at) for i in range(5000)], "file_key string, landed_at timestamp_ntz")
    got = [r.file_key for r in positions(crowd, "landed_at", ["file_key"]).orderBy(ARR).collect()]
    assert got == [f"k{i:05d}" for i in range(5000)]


def test_many_objects_of_one_landing_time_are_all_applied(spark):
    keys = [f"lake/bets/d/{i:05d}.parquet" for i in range(5000)]
    rows = [bet(5, 1, 1.0, "0", file_key=k) for k in keys]
    assert _fold(spark, [landed(k, 0) for k in keys], bets=rows)[5].TurnOver_SGD == 5000.0


def test_a_dominant_object_counts_whole_or_not_at_all(spark):
    from matchfold.plans.reductions import bets_rollup
    large = [bet(i % 7, 2, 1.0, "0", file_key="lake/bets/d/large") for i in range(7000)]
    small = [bet(3, 5, 1.0, "0", file_key="lake/bets/d/small")]
    frame = spark.createDataFrame(large + small, BETS_SCHEMA)
    assert {r.MatchId: r.TurnOver_SGD for r in bets_rollup(frame).collect()} == {i: 2000.0 + 5 * (i == 3) for i in range(7)}
    spoiled = frame.unionByName(spark.createDataFrame([bet(1, 1, 1.0, "N/A", file_key="lake/bets/d/large")], BETS_SCHEMA))
    assert {r.MatchId: r.TurnOver_SGD for r in bets_rollup(spoiled).collect()} == {3: 5.0}


def test_message_bodies_are_parsed_strictly(spark):
    from matchfold.plans.notifications import classify_notifications
    record = '{"s3":{"bucket":{"name":"b"},"object":{"key":"lake/bets/d/a"}}}'
    bodies = {  # made-up bodies, some damaged on purpose
        '{"Records":[%s]}' % record: ["ok"],
        '{"Records":[%s]} xyz' % record: ["fail"],
        '{"Records":[%s]},{}' % record: ["fail"],
        '{"Records":[%s,"x"]}' % record: ["ok", "fail"],
        "{} x": ["fail"], "{'Records':[]}": ["fail"], "": ["fail"], "[]": ["fail"], "null": ["fail"],
        "{}": ["skip"], '{"Records":[]}': ["skip"], '{"Records":5}': ["skip"],
    }
    rows = [(str(i), 1, 1, None, body) for i, body in enumerate(bodies)]
    frame = spark.createDataFrame(rows, "message_id string, receive_count int, batch_id long, received_at timestamp_ntz, body string")
    got = {}
    for r in classify_notifications(frame).orderBy("message_id", "record_no").collect():
        got.setdefault(int(r.message_id), []).append(r.status)
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def test_plain_decimal_amounts(spark):
    from matchfold.functions.betting import bad_amount
    texts = ["150", "-2.5", "+3", "1e5", "2.5E-3", "0", ".5", "5.", "1,250.00", "N/A", "", " 5", "12.5.0", None]
    df = spark.createDataFrame([(t,) for t in texts], "w string")
    got = [r[0] for r in df.select(bad_amount("w")).collect()]
    assert got == [False, False, False, False, False, False, True, True, True, True, True, True, True, False]


def test_null_key_rows_keep_their_values_for_the_rejects_table(spark):
    from matchfold.plans.fold import null_key_rows
    keys = ["lake/bets/d/a.parquet"]
    bets = spark.createDataFrame([bet(None, 10, 2.0, "1", file_key=keys[0]), bet(5, 1, 1.0, "1", file_key=keys[0])],
                                 BETS_SCHEMA)
    _, deltas = fold_plan.fold_objects(empty_from_schema(spark), spark.createDataFrame([landed(keys[0], 0)], OBJECTS_SCHEMA),
                                       bets, spark.createDataFrame([], MATCH_SCHEMA), spark.createDataFrame([], TICKS_SCHEMA))
    rows = deltas.null_keys.collect()
    assert [(r.feed, r.file_key, r.TurnOver_SGD) for r in rows] == [("bets", keys[0], 20.0)]
    assert deltas.null_keys.columns == ["feed", "file_key"] + TARGET_NAMES
    assert null_key_rows(empty_from_schema(spark), "state").columns == ["feed", "file_key"] + TARGET_NAMES
