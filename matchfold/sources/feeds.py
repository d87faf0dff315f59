"""Reading the lake: feed tables, single feed objects and day partitions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.functions.objects import feed_route
from matchfold.plans.reductions import BETS_REQUIRED, MATCH_REQUIRED, ODDS_REQUIRED
from matchfold.sources.objects import decode_objects, faults_of, rows_of
from matchfold.sources.snapshots import path_exists, reliable_checkpoint

# Columns each feed's reduction reads, by route name.
REQUIRED_COLUMNS = {
    "bets": BETS_REQUIRED,
    "match_result": MATCH_REQUIRED,
    "odds": ODDS_REQUIRED,
}

# All columns of each feed's objects.
FEED_SCHEMAS = {
    "bets": "BetId bigint, MatchId bigint, SportId bigint, CustomerId bigint, Status string, Currency string, "
            "Actual_Stake decimal(18,4), ActualRate double, Winlost string, TransDate timestamp_ntz",
    "match_result": "matchId bigint, sportId bigint, leagueId bigint, homeId bigint, awayId bigint, eventDate string, "
                    "kickOffTime string, htHomeScore bigint, htAwayScore bigint, finalHomeScore bigint, "
                    "finalAwayScore bigint, modifiedOn string",
    "odds": "oddsId bigint, matchId bigint, betType bigint, liveIndicator boolean, odds1 double, odds2 double, "
            "com1 double, comX double, com2 double, modifiedOn string",
}

# Table names of the lake, as stored under one folder.
BETS_TABLE = "bet_rows"
ODDS_TABLE = "odds_ticks"
MATCH_TABLE = "match_versions"
OBJECTS_TABLE = "landed_files"
MESSAGES_TABLE = "queue_messages"
STATE_TABLE = "h2h_base"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def require_columns(df: DataFrame, required: Sequence[str], what: str = "feed object") -> DataFrame:
    """Fail when ``df`` lacks a column the reduction reads (names are case-sensitive).

    A missing column must not be read as nulls: the reduction would turn it into a
    silent 0.  The check reads only the schema.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")
    return df


def scan_object(spark: SparkSession, uri: str, feed: str) -> DataFrame:
    """Read one landed feed object (a Parquet file or folder) and check its columns."""
    return require_columns(spark.read.parquet(uri), REQUIRED_COLUMNS[feed], f"{feed} object {uri}")


def scan_feed(feed_table: DataFrame, file_key: str, feed: str = "bets") -> DataFrame:
    """The rows of one landed object within a feed table, unchanged, repeats kept.

    The filter on ``file_key`` reaches the Parquet scan as a pushed filter.
    """
    require_columns(feed_table, REQUIRED_COLUMNS[feed], f"{feed} feed")
    return feed_table.where(F.col("file_key") == F.lit(file_key))


def scan_day_partitions(feed_table: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Rows whose ``day`` label lies between the two labels inclusive, in text order.

    Range labels (``20070101000000-20260105000000``) compare as text like any other.
    On a ``day=``-partitioned folder the same filter prunes whole partitions.
    """
    day = F.col("day")
    return feed_table.where((day >= F.lit(first_day)) & (day <= F.lit(last_day)))


def read_day_partitions(spark: SparkSession, feed_root: str, first_day: str, last_day: str) -> DataFrame:
    """Read a ``<feed>/day=<label>/`` folder for a backfill, pruning by the day label.

    ``day`` is declared as text in the read schema, so labels keep their exact form
    (type inference would turn ``20260105`` into a number) and compare in the same text
    order as above; the filter on it prunes whole partition folders.
    """
    root = feed_root.rstrip("/")
    inferred = spark.read.option("basePath", root).parquet(root).schema
    fields = [T.StructField(f.name, T.StringType() if f.name == "day" else f.dataType, f.nullable)
              for f in inferred.fields]
    df = spark.read.schema(T.StructType(fields)).option("basePath", root).parquet(root)
    return scan_day_partitions(df, first_day, last_day)


def object_key_of(file_path: str | Column, lake_root: str) -> Column:
    """The object key of a file path under ``lake_root``.

    Spark reports file paths percent-encoded; the key is percent-decoded with '+' kept
    literal (in a path it is not a space), then the root prefix is removed.
    """
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    literal_plus = F.replace(c, F.lit("+"), F.lit("%2B"))
    stray = F.regexp_replace(literal_plus, r"%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.url_decode(stray)
    # Match on the root's path part: Spark may write the scheme and authority
    # differently (file:/x versus file:///x).
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", lake_root).rstrip("/") + "/"
    return F.regexp_replace(decoded, r"^.*?" + _escape(root_path), "")


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def read_feed_objects(spark: SparkSession, lake_root: str, feed: str, prefix: str = "*") -> DataFrame:
    """Every object of one feed from a ``<root>/<prefix>/<feed>/`` folder, at any depth.

    Each row gets ``file_key`` (its object key relative to the root, from the file's
    metadata) and ``day`` (the label of its ``day=`` folder, as text; empty without one),
    like the consolidated feed tables, so the same jobs run over a lake folder.  Objects are read in one scan; use ``scan_object``
    to check one object's columns before trusting it.
    """
    root = lake_root.rstrip("/")
    df = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{prefix}/{feed}")
    key = object_key_of(F.col("_metadata.file_path"), root)
    day = F.regexp_extract(key, r"/day=([^/]*)/", 1)
    cols = [c for c in df.columns if c not in ("file_key", "day")]
    return df.select(*cols, key.alias("file_key"), day.alias("day"))


def list_landed_objects(spark: SparkSession, lake_root: str, bucket: str = "", prefix: str = "") -> DataFrame:
    """The object listing of a lake folder: file_key, bucket, size_bytes, landed_at, etag.

    Objects are found at any depth; ``prefix`` names a folder to keep to.

    Read through the ``binaryFile`` source selecting file metadata only, so object
    contents are never read (a corrupt object still lists).  ``landed_at`` is the
    file's modification time; ``etag`` is not known from a file system and is null.
    """
    root = lake_root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{root}/{prefix}".rstrip("/"))
    return files.select(
        object_key_of(F.col("path"), root).alias("file_key"),
        F.lit(bucket).alias("bucket"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("string").alias("etag"),
    )


_GLOB_CHARS = set("[]{}*?\\")


def _literal_path(path: str) -> str:
    """Escape Hadoop glob characters so a path is read literally."""
    return "".join("\\" + ch if ch in _GLOB_CHARS else ch for ch in path)


FAULT_SCHEMA = "file_key string, reason string"
LOOKUPS = 8


def read_object_files(spark: SparkSession, lake_root: str, *paths: str) -> DataFrame:
    """``file_key`` and ``content`` of every file at or below the given paths."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select(object_key_of(F.col("path"), lake_root.rstrip("/")).alias("file_key"), "content")


class ObjectReader:
    """Reads exactly the named objects of one feed from a lake folder.

    Streaming jobs hand it the keys of one micro-batch (bounded by the per-trigger cap),
    so each trigger reads its own objects instead of scanning the whole feed.  The executors
    open the objects.  One that is missing, damaged anywhere or short of a required column
    gives no rows; ``faults`` names it, and the others are read as usual.
    """

    def __init__(self, spark: SparkSession, lake_root: str, feed: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = lake_root.rstrip("/")
        self.feed = feed
        fields = (schema or T.StructType.fromDDL(FEED_SCHEMAS[feed])).fields
        self.schema = T.StructType([f for f in fields if f.name not in ("file_key", "day")])
        self._held: tuple[set[str], DataFrame | None] = set(), None

    def _names(self, keys: DataFrame) -> list[str]:
        mine = keys.select("file_key").where(feed_route("file_key") == F.lit(self.feed)).distinct()
        return sorted(r[0] for r in mine.collect() if r[0])

    def faults(self, keys: DataFrame) -> DataFrame:
        """The named objects of this feed that can't be used: ``file_key`` and ``reason``.

        Every call looks at the objects again, so one that has been mended is accepted.  Their
        rows are kept for ``read``.
        """
        names = self._names(keys)
        with ThreadPoolExecutor(LOOKUPS) as pool:
            found = list(pool.map(lambda name: path_exists(self.spark, f"{self.root}/{name}"), names))
        gone = self.spark.createDataFrame([(n, "missing") for n, there in zip(names, found) if not there], FAULT_SCHEMA)
        paths = [_literal_path(f"{self.root}/{n}") for n, there in zip(names, found) if there]
        if not paths:
            self._held = set(names), None
            return gone
        decoded = reliable_checkpoint(decode_objects(
            read_object_files(self.spark, self.root, *paths), self.schema, REQUIRED_COLUMNS[self.feed]))
        self._held = set(names), decoded
        return gone.unionByName(faults_of(decoded).where("fault <> ''").withColumnRenamed("fault", "reason"))

    def empty(self) -> DataFrame:
        fields = self.schema.fields + [T.StructField("file_key", T.StringType()), T.StructField("day", T.StringType())]
        return self.spark.createDataFrame([], T.StructType(fields))

    def read(self, keys: DataFrame) -> DataFrame:
        """Rows of the usable objects whose ``file_key`` is in ``keys``, with file_key and day."""
        names = set(self._names(keys))
        if not self._held[0] >= names:
            self.faults(keys)
        held, decoded = self._held
        if decoded is None or not names:
            return self.empty()
        rows = rows_of(decoded).select(*self.schema.fieldNames(), "file_key", "day")
        return rows if held == names else rows.where(F.col("file_key").isin(list(names)))
