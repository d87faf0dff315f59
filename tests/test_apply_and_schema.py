"""Hand-made results of applying single objects, and of the schema and join operators."""

from __future__ import annotations

from decimal import Decimal

import pytest

from matchfold import jobs
from matchfold.operators import schema as S
from matchfold.plans.apply import apply_object
from tests.builders import (
    BETS_SCHEMA, MATCH_SCHEMA, OBJECTS_SCHEMA, TICKS_SCHEMA, bet, landed, t, tick, version,
)

BETS, ODDS, RESULTS = (f"lake/{feed}/day=20260105/a.parquet" for feed in ("bets", "odds", "match_result"))


def _state(spark, *rows):
    return spark.createDataFrame([tuple(r.get(c) for c in S.TARGET_NAMES) for r in rows], S.TARGET_SCHEMA)


@pytest.fixture
def stored(spark):
    return _state(
        spark,
        dict(MatchId=1, TurnOver_SGD=5.0, Winlost_SGD=1.0, FinalHomeScore=2, FirstOdds1=1.1, LastOdds1=1.2, ModifiedOn=t(5)),
        dict(MatchId=2, HomeId=4))


def _rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("MatchId", *columns).collect()}


def test_bets_object_adds_its_totals_each_time(spark, stored, tmp_path):
    bets = spark.createDataFrame([bet(1, 10, 2.0, "4"), bet(3, 1, 1.0, None), bet(1, 99, 1.0, "0", file_key="other")], BETS_SCHEMA)
    columns = ["TurnOver_SGD", "Winlost_SGD", "HomeId"]
    table, report = apply_object(spark, str(tmp_path), stored, "bets", bets, BETS)
    assert _rows(table, *columns) == {1: (25.0, 13.0, None), 2: (0.0, 0.0, 4), 3: (1.0, 1.0, None)}
    again, second = apply_object(spark, str(tmp_path), stored, "bets", bets, BETS)
    assert _rows(again, *columns)[1] == (45.0, 25.0, None)
    assert second.version == report.version + 1


def test_rejected_bets_object_leaves_the_table_alone(spark, stored, tmp_path):
    bets = spark.createDataFrame([bet(1, 10, 2.0, "4"), bet(1, 10, 2.0, "n/a")], BETS_SCHEMA)
    table, _ = apply_object(spark, str(tmp_path), stored, "bets", bets, BETS)
    assert sorted(map(str, table.collect())) == sorted(map(str, stored.collect()))


def test_match_object_overwrites_with_what_it_knows(spark, stored, tmp_path):
    matches = spark.createDataFrame([version(1, 1, 9, 9), version(1, 2, None, 3), version(2, 1, 1, 0, sport=3)], MATCH_SCHEMA)
    table, _ = apply_object(spark, str(tmp_path), stored, "match_result", matches, RESULTS)
    assert _rows(table, "HomeId", "FinalHomeScore", "FinalAwayScore", "TurnOver_SGD") == {
        1: (10, 2, 3, 5.0), 2: (4, None, None, None)}


@pytest.mark.parametrize("minute,opening,closing", [(1, 3.1, 1.2), (9, 1.1, 3.2)])
def test_odds_object_sets_older_opening_and_newer_closing_prices(spark, stored, tmp_path, minute, opening, closing):
    ticks = spark.createDataFrame([tick(1, 1, 11, False, 3.1, minute - 1), tick(2, 1, 11, True, 3.2, minute)], TICKS_SCHEMA)
    table, _ = apply_object(spark, str(tmp_path), stored, "odds", ticks, ODDS)
    assert _rows(table, "FirstOdds1", "LastOdds1", "FinalHomeScore")[1] == (opening, closing, 2)


def test_apply_jobs_take_the_first_landed_object(spark, stored, tmp_path):
    """Each job must agree with the object applied by hand above."""
    later = BETS.replace("/a.", "/b.")
    tables = {
        "h2h_base": stored,
        "landed_files": spark.createDataFrame([landed(later, 9), landed(BETS, 3), landed(ODDS, 2), landed(RESULTS, 1)], OBJECTS_SCHEMA),
        "bet_rows": spark.createDataFrame([bet(1, 10, 2.0, "4"), bet(1, 50, 1.0, "0", file_key=later)], BETS_SCHEMA),
        "match_versions": spark.createDataFrame([version(1, 1, 7, 7)], MATCH_SCHEMA),
        "odds_ticks": spark.createDataFrame([tick(1, 1, 11, True, 3.2, 9)], TICKS_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    folder = str(tmp_path)
    assert _rows(jobs.apply_bets_file(spark, folder), "TurnOver_SGD")[1] == (25.0,)
    assert _rows(jobs.apply_match_file(spark, folder), "FinalHomeScore")[1] == (7,)
    assert _rows(jobs.apply_odds_file(spark, folder), "LastOdds1")[1] == (3.2,)
    assert _rows(jobs.apply_feed(spark, folder), "FinalHomeScore", "TurnOver_SGD")[1] == (7, 5.0)

    amounts = "BetId long, MatchId long, file_key string, stake double, rate double, winlost double"
    assert jobs.cast_to_double(spark, folder).schema.simpleString() == spark.createDataFrame([], amounts).schema.simpleString()
    merged = jobs.ensure_key(spark, folder)
    assert sorted((r.MatchId or 0, r.TurnOver_SGD or 0.0, r.HomeId or 0) for r in merged.collect()) == [(0, 0.0, 4), (0, 5.0, 0), (1, 70.0, 0)]


def test_amounts_as_doubles_and_nulls_as_zero(spark, tmp_path):
    rows = [bet(1, None, 2.0, "1e1", bet_id=1), bet(1, 3, None, None, bet_id=2), bet(1, 4, float("nan"), "-2.5", bet_id=3),
            bet(1, 9, 1.0, "0", "OPEN", bet_id=4), bet(1, 9, 1.0, "0", bet_id=5, file_key="bad"), bet(1, 9, 1.0, "?", bet_id=6, file_key="bad")]
    spark.createDataFrame(rows, BETS_SCHEMA).write.parquet(f"{tmp_path}/bet_rows.parquet")
    cast = {r.BetId: (r.stake, r.rate, r.winlost) for r in jobs.cast_to_double(spark, str(tmp_path)).collect()}
    assert cast.keys() == {1, 2, 3}
    assert (cast[1], cast[2]) == ((None, 2.0, 10.0), (3.0, None, None))
    filled = {r.BetId: (r.stake, r.rate, r.winlost) for r in jobs.fill_and_coalesce(spark, str(tmp_path)).collect()}
    assert (filled[1], filled[2]) == ((0.0, 2.0, 10.0), (3.0, 0.0, 0.0))
    assert filled[3][1] != filled[3][1] and filled[3][2] == -2.5


@pytest.fixture
def sides(spark):
    left = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (None, "c", 3)], "k long, v string, l int")
    return left, spark.createDataFrame([(2, "B", 20), (4, "D", 40), (None, "N", 50)], "k long, v string, r int")


def test_types_are_aligned_and_missing_columns_padded(spark):
    base = spark.createDataFrame([(1, 1.5, "x")], "k long, amount double, name string")
    delta = spark.createDataFrame([("7", Decimal("2.50"), 3)], "k string, amount decimal(9,2), name int")
    aligned = S.align_types(delta, base, ["k", "amount", "absent"])
    assert aligned.schema.simpleString() == "struct<k:bigint,amount:double,name:int>"
    assert tuple(aligned.first()) == (7, 2.5, 3)

    wanted = [("name", base.schema["name"].dataType), ("extra", base.schema["amount"].dataType), ("k", base.schema["k"].dataType)]
    padded = S.pad_columns(base, wanted)
    assert padded.schema.simpleString() == "struct<name:string,extra:double,k:bigint>"
    assert tuple(padded.first()) == ("x", None, 1)
