"""Small hand-made feed tables for tests (all values invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

BETS_SCHEMA = T.StructType([
    T.StructField("BetId", T.LongType()), T.StructField("MatchId", T.LongType()),
    T.StructField("SportId", T.LongType()), T.StructField("CustomerId", T.LongType()),
    T.StructField("Status", T.StringType()), T.StructField("Currency", T.StringType()),
    T.StructField("Actual_Stake", T.DecimalType(18, 4)), T.StructField("ActualRate", T.DoubleType()),
    T.StructField("Winlost", T.StringType()), T.StructField("TransDate", T.TimestampNTZType()),
    T.StructField("file_key", T.StringType()), T.StructField("day", T.StringType()),
])
TICKS_SCHEMA = T.StructType([
    T.StructField("oddsId", T.LongType()), T.StructField("matchId", T.LongType()),
    T.StructField("betType", T.LongType()), T.StructField("liveIndicator", T.BooleanType()),
    T.StructField("odds1", T.DoubleType()), T.StructField("odds2", T.DoubleType()),
    T.StructField("com1", T.DoubleType()), T.StructField("comX", T.DoubleType()),
    T.StructField("com2", T.DoubleType()), T.StructField("modifiedOn", T.StringType()),
    T.StructField("file_key", T.StringType()), T.StructField("day", T.StringType()),
])
MATCH_SCHEMA = T.StructType([
    T.StructField("matchId", T.LongType()), T.StructField("sportId", T.LongType()),
    T.StructField("leagueId", T.LongType()), T.StructField("homeId", T.LongType()),
    T.StructField("awayId", T.LongType()), T.StructField("eventDate", T.StringType()),
    T.StructField("kickOffTime", T.StringType()), T.StructField("htHomeScore", T.LongType()),
    T.StructField("htAwayScore", T.LongType()), T.StructField("finalHomeScore", T.LongType()),
    T.StructField("finalAwayScore", T.LongType()), T.StructField("modifiedOn", T.StringType()),
    T.StructField("file_key", T.StringType()), T.StructField("day", T.StringType()),
])
OBJECTS_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()), T.StructField("bucket", T.StringType()),
    T.StructField("size_bytes", T.LongType()), T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("etag", T.StringType()),
])
MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("receive_count", T.IntegerType()),
    T.StructField("batch_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

T0 = dt.datetime(2026, 1, 5, 0, 0, 0)


def t(i: int) -> str:
    """A tick or version time ``i`` minutes after a fixed start, as the feeds write it."""
    return (T0 + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M:%S.%f")


def bet(match, stake, rate, winlost, status="WON", sport=1, file_key="lake/bets/day=20260105/a.parquet",
        bet_id=1, customer=7):
    return (bet_id, match, sport, customer, status, "SGD",
            None if stake is None else Decimal(str(stake)), rate, winlost, T0, file_key, "20260105")


def tick(odds_id, match, bet_type, live, odds1, time_i, file_key="lake/odds/day=20260105/a.parquet",
         odds2=2.0, com1=1.5, comx=3.0, com2=4.0):
    return (odds_id, match, bet_type, live, odds1, odds2, com1, comx, com2,
            None if time_i is None else t(time_i), file_key, "20260105")


def version(match, time_i, final_home=None, final_away=None, file_key="lake/match_result/day=20260105/a.parquet",
            sport=1, home=10, away=20):
    return (match, sport, 3, home, away, "2026-01-06", "2026-01-06 15:00:00", None, None,
            final_home, final_away, None if time_i is None else t(time_i), file_key, "20260105")


def landed(file_key, minutes, bucket="lake-raw"):
    return (file_key, bucket, 100, T0 + dt.timedelta(minutes=minutes), "etag")
