"""One row per match for each feed, kept current while object files land in a lake folder.

The batch reductions run on the stream as they are: Spark's state store holds their
aggregates, so a trigger reads only new objects and touches only their matches.  There is no
watermark: the state covers every match ever seen, and late rows count like any others.
Many matches call for Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

Each trigger appends the rows that it changed; ``read_rollup`` takes the newest row of each
match.  An object is applied whole by the trigger that finds its file, once, and through
restarts.  A file must not be rewritten under its name later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from matchfold.operators.schema import KEY
from matchfold.plans import reductions as R
from matchfold.sources.feeds import FEED_SCHEMAS, REQUIRED_COLUMNS, object_key_of
from matchfold.sources.objects import bad_amounts, decode_objects, faults_of, rows_of
from matchfold.streaming.consolidate import BINARY_FILE_SCHEMA, _guard_new_checkpoint, _start, append_files
from matchfold.streaming.sinks import BatchLog

REDUCTIONS = {"bets": R.settled_totals, "match_result": R.match_latest, "odds": R.odds_summary}


def landed_objects(spark: SparkSession, lake_root: str, feed: str, max_files_per_trigger: int = 100) -> DataFrame:
    """A stream of a feed's objects as ``decode_objects`` gives them, opened by the executors.

    Bets objects with a settled amount that is no number count as faulty.
    """
    root = lake_root.rstrip("/")
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .load(f"{root}/*/{feed}")
    )
    return decode_objects(
        files.select(object_key_of(F.col("path"), root).alias("file_key"), "content"),
        T.StructType.fromDDL(FEED_SCHEMAS[feed]), REQUIRED_COLUMNS[feed], bad_amounts if feed == "bets" else None)


def stream_rollup(objects: DataFrame, feed: str, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a feed's reduction to one row per match current; faulty objects are left out."""
    log = BatchLog(objects.sparkSession, out_root)
    _guard_new_checkpoint(objects.sparkSession, checkpoint, bool(log.committed()))

    def handle(changed: DataFrame, batch_id: int) -> None:
        log.append(changed.withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    return _start(REDUCTIONS[feed](rows_of(objects)), handle, checkpoint, available_now, "update")


def stream_faulty_objects(objects: DataFrame, out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """List the objects that a rollup leaves out: ``file_key`` and ``fault``, as Parquet files."""
    return append_files(faults_of(objects).where("fault <> ''"), out_root, checkpoint, available_now)


def read_rollup(spark: SparkSession, feed: str, out_root: str) -> DataFrame:
    """The current row of every match, in the columns of the batch reduction."""
    none = spark.createDataFrame([], FEED_SCHEMAS[feed])
    columns = REDUCTIONS[feed](none).schema
    log = BatchLog(spark, out_root).read(T.StructType([*columns, T.StructField("batch", T.LongType())]))
    if log is None:
        return spark.createDataFrame([], columns)
    newest = log.groupBy(KEY).agg(F.max_by(F.struct(*columns.names), "batch").alias("row"))
    return newest.select("row.*")
