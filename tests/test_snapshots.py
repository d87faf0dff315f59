"""The versioned snapshot store and state loading."""

from __future__ import annotations

import os
import tempfile
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from matchfold.operators.schema import TARGET_NAMES, empty_from_schema
from matchfold.sources.snapshots import SnapshotStore, at_once, load_state_or_empty


def _table(spark, n):
    return empty_from_schema(spark).unionByName(
        spark.range(n).select(F.col("id").alias("MatchId"))
        .select(*[F.col("MatchId") if c == "MatchId" else F.lit(None).cast(t).alias(c)
                  for c, t in [(f.name, f.dataType) for f in empty_from_schema(spark).schema.fields]]))


def test_versions_are_new_folders_and_replays_are_no_ops(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = SnapshotStore(spark, root)
    assert store.latest() is None
    v0 = store.write(_table(spark, 3))
    v1 = store.write(_table(spark, 5))
    assert (v0, v1) == (0, 1)
    assert store.read().count() == 5
    assert store.read(0).count() == 3
    assert store.write(_table(spark, 9), version=1) == 1
    assert store.read(1).count() == 5
    assert store.read().columns == TARGET_NAMES


def test_incomplete_version_is_not_read(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = SnapshotStore(spark, root)
    store.write(_table(spark, 2))
    os.makedirs(os.path.join(root, "v=1", "attempt"))
    assert store.latest() == 0
    assert store.read().count() == 2


def test_keep_prunes_only_versions_of_this_run(spark):
    root = tempfile.mkdtemp(prefix="store-")
    SnapshotStore(spark, root).write(_table(spark, 1))
    store = SnapshotStore(spark, root)
    for _ in range(4):
        store.write(_table(spark, 1), keep=2)
    assert store.versions() == [0, 3, 4]


def test_load_state_or_empty(spark):
    missing = os.path.join(tempfile.mkdtemp(prefix="state-"), "nothing-here")
    empty = load_state_or_empty(spark, missing)
    assert empty.count() == 0 and empty.columns == TARGET_NAMES
    root = tempfile.mkdtemp(prefix="store-")
    SnapshotStore(spark, root).write(_table(spark, 4))
    assert load_state_or_empty(spark, root).count() == 4
    broken = tempfile.mkdtemp(prefix="state-")
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")
    with pytest.raises(Exception):
        load_state_or_empty(spark, broken).collect()


def test_reading_objects_and_day_partitions_from_a_folder_layout(spark):
    from matchfold.sources.feeds import read_day_partitions, scan_object
    root = tempfile.mkdtemp(prefix="lake-")
    rows = [(1, 5, "20260201"), (2, 5, "20260207"), (3, 5, "20260208"), (4, 5, "20070101000000-20260105000000"),
            (5, 5, "0202")]
    df = spark.createDataFrame(rows, "oddsId long, betType long, day string")
    df.write.partitionBy("day").parquet(os.path.join(root, "odds"))
    got = sorted(r.oddsId for r in read_day_partitions(spark, os.path.join(root, "odds"), "20260201", "20260207").collect())
    assert got == [1, 2]
    labels = {r.day for r in read_day_partitions(spark, os.path.join(root, "odds"), "0", "1").collect()}
    assert labels == {"0202"}
    with pytest.raises(ValueError):
        scan_object(spark, os.path.join(root, "odds"), "odds")


def test_feed_objects_read_from_a_lake_layout(spark):
    from matchfold.sources.feeds import read_feed_objects
    # Object names with a space and a literal '+', as landed objects may have.
    root = tempfile.mkdtemp(prefix="lake-")
    names = ["sportsbook/bets/day=20260105/a b.parquet", "sportsbook/bets/day=20260106/x+y.parquet"]
    for i, name in enumerate(names):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        import pyarrow as pa
        import pyarrow.parquet as pq
        pq.write_table(pa.table({"MatchId": [i, i], "SportId": [1, 1]}), path)
    got = sorted((r.file_key, r.day, r.MatchId) for r in read_feed_objects(spark, root, "bets").collect())
    with_scheme = sorted((r.file_key, r.day, r.MatchId)
                         for r in read_feed_objects(spark, "file://" + root, "bets").collect())
    assert with_scheme == got
    assert got == [(names[0], "20260105", 0), (names[0], "20260105", 0),
                   (names[1], "20260106", 1), (names[1], "20260106", 1)]


def test_landed_objects_are_listed_without_reading_contents(spark):
    from matchfold.sources.feeds import list_landed_objects
    # A corrupt object, made up for the test, still lists.
    root = tempfile.mkdtemp(prefix="lake-")
    path = os.path.join(root, "sportsbook", "odds", "day=20260105", "broken+1.parquet")
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write("not parquet")
    rows = list_landed_objects(spark, root, "lake-raw").collect()
    assert [(r.file_key, r.bucket, r.size_bytes) for r in rows] == [
        ("sportsbook/odds/day=20260105/broken+1.parquet", "lake-raw", 11)]
    assert rows[0].landed_at is not None


def test_outputs_of_a_version_are_written_at_once_and_before_its_marker(spark):
    """Steps that wait for each other can only end if they run side by side."""
    both = Barrier(2, timeout=60)
    assert at_once(spark, [lambda: (both.wait(), spark.range(3).count())[1], lambda: (both.wait(), "b")[1]]) == [3, "b"]

    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    seen = []
    store.write(_table(spark, 2), version=0, alongside=[lambda: both.wait(), lambda: both.wait(), lambda: seen.append(store.is_committed(0))])
    assert seen == [False] and store.is_committed(0)
    with pytest.raises(ZeroDivisionError):
        store.write(_table(spark, 2), version=1, alongside=[lambda: 1 / 0])
    assert store.latest() == 0
