"""Notification parsing, key decoding, routing and delivery outcomes on hand-made messages.

Every message body and object key here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from matchfold.functions.objects import decode_object_key, feed_route, path_segment
from matchfold.plans import notifications as N
from matchfold.plans.reductions import rejected_bets_objects
from tests.builders import BETS_SCHEMA, MESSAGES_SCHEMA, OBJECTS_SCHEMA, T0, bet, landed


def _body(*records):
    return json.dumps({"Records": [
        {"eventTime": "2026-01-05T00:00:00Z", "eventName": "ObjectCreated:Put",
         "s3": {"bucket": {"name": b}, "object": {"key": k}}} for b, k in records]})


def _messages(spark, bodies):
    rows = [(f"m{i}", 1, 1, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def test_decode_object_key(spark):
    raw = ["lake/bets/day%3D20260105/a+b.parquet", "%2B", "w-100%-3.parquet", "caf%C3%A9", "bad%FF", "A%2fB"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(decode_object_key("raw")).collect()]
    assert got == ["lake/bets/day=20260105/a b.parquet", "+", "w-100%-3.parquet", "café", "bad�", "A/B"]


def test_route_by_path(spark):
    keys = ["lake/bets/x", "lake/odds/x", "lake/match_result/x", "lake/other/x", "lake//x", "x.parquet",
            "lake/Bets/x", "lake/bets"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [(r[0], r[1]) for r in df.select(path_segment("k"), feed_route("k")).collect()]
    assert got == [("bets", "bets"), ("odds", "odds"), ("match_result", "match_result"), ("other", "other"),
                   ("", "other"), (None, "fail"), ("Bets", "other"), ("bets", "bets")]


def test_classify_bodies(spark):
    bodies = [None, "invalid-json", "{}", "[]", "null", json.dumps({"Records": []}),
              json.dumps({"version": "0", "detail": {}}),
              _body(("b", "lake/bets/a.parquet"), ("b", "lake/odds/c.parquet")),
              _body(("", "lake/bets/a.parquet")), _body(("b", None)),
              _body(("b", "k/bets/a")) + "] xyz", _body(("b", "k/bets/a")) + ', "x"', _body(("b", "k/bets/a")) + " {}",
              " " + _body(("b", "k/bets/a")) + " \n"]
    out = N.classify_notifications(_messages(spark, bodies)).orderBy(F.length("message_id"), "message_id", "record_no").collect()
    got = [(r.message_id, r.record_no, r.status) for r in out]
    assert got == [
        ("m0", None, "fail"), ("m1", None, "fail"), ("m2", None, "skip"), ("m3", None, "fail"),
        ("m4", None, "fail"), ("m5", None, "skip"), ("m6", None, "skip"),
        ("m7", 0, "ok"), ("m7", 1, "ok"), ("m8", 0, "fail"), ("m9", 0, "fail"),
        ("m10", None, "fail"), ("m11", None, "fail"), ("m12", None, "fail"), ("m13", 0, "ok"),
    ]


def test_failures_redeliveries_and_dead_letters(spark):
    objects = spark.createDataFrame([landed("lake/bets/good.parquet", 0, "b"), landed("lake/bets/bad.parquet", 1, "b")],
                                    OBJECTS_SCHEMA)
    bets = spark.createDataFrame([bet(1, 1, 1.0, "N/A", file_key="lake/bets/bad.parquet")], BETS_SCHEMA)
    rows = [
        ("ok", 1, 1, T0, _body(("b", "lake/bets/good.parquet"))),
        ("dup", 1, 1, T0 + dt.timedelta(seconds=1), _body(("b", "lake/bets/good.parquet"))),
        ("other", 1, 1, T0, _body(("b", "lake/settlement/x.parquet"))),
        ("noslash", 1, 2, T0, _body(("b", "x.parquet"))),
        ("missing", 1, 2, T0, _body(("b", "lake/odds/never.parquet"))),
        ("rejected", 1, 3, T0, _body(("b", "lake/bets/bad.parquet"))),
        ("rejected", 2, 4, T0, _body(("b", "lake/bets/bad.parquet"))),
        ("rejected", 3, 5, T0, _body(("b", "lake/bets/bad.parquet"))),
    ]
    messages = spark.createDataFrame(rows, MESSAGES_SCHEMA)
    checks = N.record_checks(messages, objects, rejected_bets_objects(bets))
    deliveries = N.delivery_status(checks)
    states = {r.message_id: r.state for r in N.retry_dead_letter(deliveries).collect()}
    assert states == {"ok": "done", "dup": "done", "other": "done", "noslash": "retry", "missing": "retry",
                      "rejected": "dead_letter"}
    fails = {r.batch_id: (r.deliveries, r.failed, r.failed_ids) for r in N.isolate_failures(deliveries).collect()}
    assert fails[1] == (3, 0, [])
    assert fails[2] == (2, 2, ["missing", "noslash"])
    metrics = {r.batch_id: (r.dead_letters, r.alarm) for r in N.batch_metrics(deliveries).collect()}
    assert metrics[5] == (1, True) and metrics[4] == (0, False)
    outcomes = {r.message_id: (r.outcome, r.applied) for r in
                N.delivery_outcomes(N.first_applications(checks)).where(F.col("receive_count") == 1).collect()}
    assert outcomes["ok"] == ("applied", 1)
    assert outcomes["dup"] == ("skipped", 0)
    assert outcomes["other"] == ("skipped", 0)
    assert outcomes["missing"] == ("failed", 0)


def test_decoding_agrees_with_a_plain_percent_decoder_on_random_keys(spark):
    import random
    from urllib.parse import unquote_plus
    # Random keys, made up for the test, mixing escapes, stray '%', '+' and multi-byte text.
    rng = random.Random(5)
    alphabet = list("ab/=+%-_.") + ["%2B", "%3D", "%20", "%C3%A9", "%E2%82%AC", "%FF", "%zz", "%4", "é"]
    keys = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "raw string")
    got = {r.raw: r.decoded for r in df.select("raw", decode_object_key("raw").alias("decoded")).collect()}
    bad = [(k, got[k], unquote_plus(k)) for k in keys if got[k] != unquote_plus(k)]
    assert not bad, bad[:5]
