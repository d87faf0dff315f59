"""Order-aware aggregates: first, last, latest row and newest/oldest non-null value.

The feeds are grouped by one key and need "the value at the earliest / latest time".
Spark's ``min_by`` / ``max_by`` express that as ordinary aggregates with a partial
(map-side) and a final step, so a hot key is pre-reduced in every map task instead of
being sorted whole in one task, which a top-1 window would do.

An ordering is any orderable column, usually ``struct(time, tie_breaker)``.  A struct
compares field by field with nulls lowest, so a null time sorts first.  Rows whose
ordering is null are skipped by ``min_by`` / ``max_by``; ``when(cond, ordering)`` uses
that to filter inside an aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordering(*cols: str | Column) -> Column:
    """A composite ordering key: fields compared in order, nulls lowest."""
    return F.struct(*[_c(c) for c in cols])


def first_by(value: str | Column, order: Column, where: Column | None = None) -> Column:
    """Value of the row with the smallest ``order`` (among rows where ``where`` is true)."""
    key = order if where is None else F.when(where, order)
    return F.min_by(_c(value), key)


def last_by(value: str | Column, order: Column, where: Column | None = None) -> Column:
    """Value of the row with the greatest ``order`` (among rows where ``where`` is true)."""
    key = order if where is None else F.when(where, order)
    return F.max_by(_c(value), key)


def newest_non_null(value: str | Column, order: Column) -> Column:
    """The non-null value with the greatest ``order``; null when every value is null."""
    v = _c(value)
    return F.max_by(v, F.when(v.isNotNull(), order))


def oldest_non_null(value: str | Column, order: Column) -> Column:
    """The non-null value with the smallest ``order``; null when every value is null."""
    v = _c(value)
    return F.min_by(v, F.when(v.isNotNull(), order))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """One row per key: the values of the row with the greatest ``time_col``, nulls included.

    Ties on the time go to the row greatest in ``value_cols`` taken in order, nulls
    lowest, so the choice is deterministic.  The ordering and the values form one
    struct, so a single ``max`` aggregate does the work.
    """
    fields = ", ".join([f"`{time_col}` AS __t"] + [f"`{c}`" for c in value_cols])
    out = df.groupBy(*keys).agg(F.expr(f"max(struct({fields})) AS __row"))
    return out.selectExpr(*[f"`{k}`" for k in keys], *[f"__row.`{c}` AS `{c}`" for c in value_cols])


def order_within_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Sort rows inside each key (for output or inspection); a shuffle on the key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)


def order_ticks(df: DataFrame, key: str = "matchId", time_col: str = "modifiedOn", tie: str = "oddsId") -> DataFrame:
    """Ticks ordered by match, then time (nulls first), then tick id."""
    return df.orderBy(F.col(key).asc_nulls_first(), F.col(time_col).asc_nulls_first(), F.col(tie).asc_nulls_first())
