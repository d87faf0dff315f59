"""What was last known before each row of a timeline, also for keys with very many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchfold.operators import ordered


def last_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``last_<value>`` for each value: the last non-null one in earlier rows of the key.

    ``order`` starts with a time as text, ``yyyy-MM-dd HH:...``.  Each key's rows are worked
    on hour by hour, and an hour starts with what the hours before it left, so a key that
    holds much of the table is spread over many tasks.  Rows with a null key have no
    earlier rows outside their hour.
    """
    parts = rows.withColumn("__hour", F.substring(order[0], 1, 13))
    left = parts.groupBy(*keys, "__hour").agg(
        *[ordered.newest_non_null(v, ordered.ordering(*order)).alias(f"__left_{v}") for v in values])
    hours = Window.partitionBy(*keys).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(
        *keys, "__hour", *[F.last(f"__left_{v}", ignorenulls=True).over(hours).alias(f"__carried_{v}") for v in values])
    inside = Window.partitionBy(*keys, "__hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    found = parts.join(carried, [*keys, "__hour"], "left").withColumns({
        f"last_{v}": F.coalesce(F.last(v, ignorenulls=True).over(inside), f"__carried_{v}") for v in values})
    return found.drop("__hour", *[f"__carried_{v}" for v in values])
