"""A versioned Parquet store for the per-match table.

Layout under a root folder::

    <root>/v=<n>/<attempt>/table/      Parquet files of the table
    <root>/v=<n>/<attempt>/applied/    (optional) objects applied to reach this version
    <root>/v=<n>/_COMMITTED-<attempt>  written last: the version is complete

A write never touches the version it read from, and never deletes or overwrites
files: each attempt writes into its own folder and the marker names the attempt
that completed.  Readers take the newest version with a marker, so a job that dies
mid-write leaves the previous version readable.  Writing a version that is already
complete (a replayed micro-batch) is a no-op, since the same inputs give the same
table.  File-system calls go through Hadoop's ``FileSystem`` API of the session, so
the same code works on HDFS or an object store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from matchfold.operators.schema import TARGET_SCHEMA, empty_from_schema, validate_and_order

MARKER = "_COMMITTED-"
_VERSION = re.compile(r"^v=(\d+)$")


def _jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    jpath = _jvm_path(spark, path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def any_path(spark: SparkSession, pattern: str) -> bool:
    """Whether anything lies at a path with wildcards."""
    fs, jpattern = _fs(spark, pattern)
    return bool(fs.globStatus(jpattern))


def _touch(spark: SparkSession, path: str, text: str = "") -> None:
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _delete(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's ``spark.checkpoint.dir`` (a shared folder on a
    cluster).  Raises when the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return f"{base.rstrip('/')}/matchfold/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage.

    The folder is ``spark.checkpoint.dir`` (a shared folder on a cluster), applied to
    the context when the context has none yet.  Unlike a local checkpoint, the data
    survives the loss of the executor that computed it.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> list:
    """Run steps that start Spark jobs of their own at the same time; their results, in order.

    Small jobs leave most of a cluster idle, so steps that don't need each other needn't wait.
    All steps have ended when this returns or raises.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


class SnapshotStore:
    """Versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema=TARGET_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def _listing(self) -> dict[int, str | None]:
        """Every version folder, with the committed attempt or None."""
        fs, jroot = _fs(self.spark, self.root)
        if not fs.exists(jroot):
            return {}
        found: dict[int, str | None] = {}
        for status in fs.listStatus(jroot):
            m = _VERSION.match(status.getPath().getName())
            if not m:
                continue
            markers = sorted(
                child.getPath().getName()[len(MARKER):]
                for child in fs.listStatus(status.getPath())
                if child.getPath().getName().startswith(MARKER)
            )
            found[int(m.group(1))] = markers[0] if markers else None
        return found

    def versions(self, complete_only: bool = True) -> list[int]:
        return sorted(v for v, a in self._listing().items() if a is not None or not complete_only)

    def latest(self, below: int | None = None) -> int | None:
        """The newest complete version (below ``below`` if given).

        Micro-batch ids are consecutive, so ``below - 1`` is checked first without
        listing every version.
        """
        if below is not None and below > 0 and self.is_committed(below - 1):
            return below - 1
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def _committed_attempt(self, version: int) -> str | None:
        """The committed attempt of one version, listing only that version's folder."""
        fs, jdir = _fs(self.spark, self.version_path(version))
        if not fs.exists(jdir):
            return None
        marks = sorted(c.getPath().getName()[len(MARKER):] for c in fs.listStatus(jdir)
                       if c.getPath().getName().startswith(MARKER))
        return marks[0] if marks else None

    def is_committed(self, version: int) -> bool:
        return self._committed_attempt(version) is not None

    def _attempt_path(self, version: int) -> str | None:
        attempt = self._committed_attempt(version)
        return None if attempt is None else f"{self.version_path(version)}/{attempt}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """The table at ``version`` (default: the newest complete one), or None."""
        v = self.latest() if version is None else version
        path = None if v is None else self._attempt_path(v)
        if path is None:
            return None
        df = self.spark.read.schema(self.schema).parquet(f"{path}/table")
        return validate_and_order(df, self.schema)

    def read_applied(self, version: int | None = None) -> DataFrame | None:
        v = self.latest() if version is None else version
        path = None if v is None else self._attempt_path(v)
        if path is None or not path_exists(self.spark, f"{path}/applied"):
            return None
        return self.spark.read.schema("file_key string").parquet(f"{path}/applied")

    def write(self, table: DataFrame, version: int | None = None, applied: DataFrame | None = None,
              keep: int | None = None, alongside: Sequence[Callable[[], object]] = ()) -> int:
        """Write ``table`` (and the applied-object list) as complete version ``version``.

        The default version is one above every existing one.  The marker is written
        only after every file of the attempt is in place and the steps ``alongside``, which
        write other outputs of this version at the same time, have ended.  With ``keep``, versions this
        store object wrote earlier in the same run are pruned down to the newest
        ``keep``; versions of other runs are never removed.
        """
        table = validate_and_order(table, self.schema)
        if version is None:
            listing = self._listing()
            version = (max(listing) + 1) if listing else 0
        elif self.is_committed(version):
            return version
        attempt = uuid.uuid4().hex[:16]
        apath = f"{self.version_path(version)}/{attempt}"
        parts = {"table": table} if applied is None else {"table": table, "applied": applied}
        at_once(self.spark, [*(partial(df.write.mode("errorifexists").parquet, f"{apath}/{name}") for name, df in parts.items()), *alongside])
        _touch(self.spark, f"{self.version_path(version)}/{MARKER}{attempt}", str(version))
        self._written.append(version)
        if keep is not None and keep > 0:
            for old in sorted(set(self._written))[:-keep]:
                _delete(self.spark, self.version_path(old))
                self._written = [v for v in self._written if v != old]
        return version


def load_state_or_empty(spark: SparkSession, location: str, schema=TARGET_SCHEMA) -> DataFrame:
    """The stored table at ``location``, or an empty typed table when nothing is stored.

    ``location`` is either a snapshot store (the newest complete version is read) or a
    plain Parquet path.  Only "not found" gives the empty table; an unreadable file or
    a denied access raises.  The result is checked against the target schema.
    """
    store = SnapshotStore(spark, location, schema)
    if not path_exists(spark, location):
        return empty_from_schema(spark, schema)
    if store.versions(complete_only=False):
        latest = store.read()
        return latest if latest is not None else empty_from_schema(spark, schema)
    return validate_and_order(spark.read.parquet(location), schema)


def write_snapshot(spark: SparkSession, table: DataFrame, root: str, applied: DataFrame | None = None) -> DataFrame:
    """Write ``table`` as a new complete version under ``root`` and read it back."""
    store = SnapshotStore(spark, root)
    version = store.write(table, applied=applied)
    return store.read(version)
