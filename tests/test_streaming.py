"""Streams of landed objects: numbering of arrivals, and objects that can't be read."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq

from matchfold.jobs import Lake
from matchfold.sources.feeds import ObjectReader

NOTICE = "file_key string, landed_at timestamp_ntz"


def _notices(spark, folder, *files):
    """A stream that takes one file of notices per trigger."""
    for rows in files:
        spark.createDataFrame(rows, NOTICE).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(NOTICE).option("maxFilesPerTrigger", 1).parquet(folder)


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_a_mended_object_is_read(spark, sf001, tmp_path):
    ticks = Lake(spark, sf001).ticks.drop("file_key", "day").limit(5)
    reader = ObjectReader(spark, str(tmp_path), "odds", schema=ticks.schema)
    key = "lake/odds/day=1/a.parquet"
    keys = spark.createDataFrame([(key,)], "file_key string")
    assert [r.file_key for r in reader.faults(keys).collect()] == [key]
    assert reader.read(keys).count() == 0
    os.makedirs((tmp_path / key).parent)
    pq.write_table(ticks.toArrow(), tmp_path / key)
    assert reader.faults(keys).count() == 0
    assert reader.read(keys).count() == 5
