"""Joins with short tables whose size has been measured, and components of a graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32_000_000
COMMON = 10_000
"""Keys that stand in more rows than this are looked up by broadcast, not by a shuffle."""


def broadcast_if_small(table: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Mark a checkpointed table for broadcast if its rows fit ``BROADCAST_BYTES``.

    A larger one stays as it is, and a join with it shuffles both sides.  ``row_bytes`` is
    the size of a row, or an expression for it where rows hold arrays.
    """
    size = table.agg(F.sum(row_bytes if isinstance(row_bytes, Column) else F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def look_up(rows: DataFrame, counted: DataFrame, key: str, common: int = COMMON) -> DataFrame:
    """Join rows with one row for each key, whose ``n`` says how many of them have it.

    Both should be checkpointed or cheap to read again.  Keys in more than ``common`` rows are
    sent to all tasks if they fit, so no task gets all rows of such a key.
    """
    frequent = broadcast_if_small(counted.where(F.col("n") > common), 64)
    others = rows.join(frequent.select(key), key, "left_anti").join(counted.where(F.col("n") <= common), key)
    return rows.join(frequent, key).unionByName(others)


def broadcast_limit(counted: DataFrame) -> int:
    """The smallest power of ten (or 0) so that all keys in more rows than that can be broadcast.

    With it, ``look_up`` shuffles only the rows of keys too rare for the broadcast table.
    """
    limits = [0, *(10**i for i in range(5))]
    keys = counted.agg(*[F.count_if(F.col("n") > limit) for limit in limits]).first()
    return next((limit for limit, n in zip(limits, keys) if 64 * n <= BROADCAST_BYTES), COMMON)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, from links ``(a, b)`` of bigint ids.

    Returns ``(id, component)`` for every id whose component holds a smaller one; an id
    without a row is the smallest of its component.  Each pass moves the links of an id to
    the smallest id among its neighbours, first for its larger, then for its smaller
    neighbours, until only stars around the smallest ids are left.  The number of passes
    grows with the logarithm of the longest path; all of them are joins and aggregates.
    """
    links = _downward(links.select("a", "b")).checkpoint()
    seen = None
    while (now := _state(links)) != seen:
        seen = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _downward(moved.unionByName(least.withColumnRenamed("least", "b"))).checkpoint()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
