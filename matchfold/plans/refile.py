"""Rewrite feeds of many small objects into partitions by the day that their rows tell of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVENT_DAY = "event_day"


def event_day(feed: str) -> Column:
    """The day of a row's own time as text; null if it has none."""
    if feed == "bets":
        return F.to_date("TransDate").cast("string")
    return F.when(F.col("modifiedOn") != "", F.substring("modifiedOn", 1, 10))


def refile(rows: DataFrame, feed: str, out_root: str) -> DataFrame:
    """Write a feed anew under ``out_root``, partitioned by event day, and read it back.

    Rows of a day are brought together; Spark splits very large days and joins small ones, so
    files have a useful size.  Raises if the written feed has more or fewer rows than the old
    one, which stays as it is.
    """
    path = f"{out_root.rstrip('/')}/{feed}"
    rows.withColumn(EVENT_DAY, event_day(feed)).hint("rebalance", EVENT_DAY).write.partitionBy(EVENT_DAY).mode("errorifexists").parquet(path)
    written = read_refiled(rows.sparkSession, rows.schema, feed, out_root)
    before, after = rows.count(), written.count()
    if before != after:
        raise RuntimeError(f"{feed}: {before} rows were read, but {after} written")
    return written


def read_refiled(spark: SparkSession, schema: T.StructType, feed: str, out_root: str) -> DataFrame:
    """A rewritten feed with ``event_day`` as text; a filter on it reads only those days."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(EVENT_DAY, T.StringType())])).parquet(f"{out_root.rstrip('/')}/{feed}")


def day_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and event day: rows, rows filed under another day before, and old objects."""
    moved = ~F.col("day").eqNullSafe(F.replace(EVENT_DAY, F.lit("-"), F.lit("")))
    report = None
    for feed, rows in feeds.items():
        own = rows.groupBy(F.lit(feed).alias("feed"), EVENT_DAY).agg(
            F.count("*").alias("rows"), F.count_if(moved | F.col(EVENT_DAY).isNull()).alias("moved_rows"), F.countDistinct("file_key").alias("objects"))
        report = own if report is None else report.unionByName(own)
    return report
