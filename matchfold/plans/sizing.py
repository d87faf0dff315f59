"""Work dealt out by the size of its input, so that a task's memory doesn't grow with it.

Sorts, aggregates and shuffles hold the rows of a task in memory.  A session's number of
shuffle partitions is fixed, and scans of large tables pack many files into one task.  Jobs
over whole feeds therefore ask for more shuffle partitions when there are more rows, and for
scans of a few files a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

PARTITIONS = "spark.sql.shuffle.partitions"
MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCANNED_SIZE = "spark.sql.files.maxPartitionBytes"

ROWS_A_TASK = 100_000
MERGED_BYTES = 8 << 20
"""Adaptive execution merges small partitions up to this size; sorted rows take about ten times as much."""
SCANNED_BYTES = 16 << 20
"""The most that a task scans, except for a larger row group."""


@contextmanager
def dealt_by_rows(*inputs: DataFrame) -> Iterator[None]:
    """Plan the scans and shuffles of queries that run within this block for the rows of ``inputs``.

    Never fewer partitions than the session has.  The settings are the session's, so other
    queries that start meanwhile use them too, and are set back at the end.  A result that is
    computed later must be materialized within the block.
    """
    conf = inputs[0].sparkSession.conf
    before = {name: conf.get(name) for name in (PARTITIONS, MERGED_SIZE, SCANNED_SIZE)}
    wanted = -(-sum(rows.count() for rows in inputs) // ROWS_A_TASK)
    conf.set(PARTITIONS, str(max(wanted, int(before[PARTITIONS]))))
    conf.set(MERGED_SIZE, str(MERGED_BYTES))
    conf.set(SCANNED_SIZE, str(SCANNED_BYTES))
    try:
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)
