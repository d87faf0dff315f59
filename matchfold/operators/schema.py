"""Target schema of the per-match table and the schema operators around it."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "MatchId"

# The stored per-match table: names, Spark types and order (all nullable).
TARGET_COLUMNS: list[tuple[str, T.DataType]] = [
    ("MatchId", T.LongType()),
    ("BetType", T.LongType()),
    ("HomeId", T.LongType()),
    ("AwayId", T.LongType()),
    ("HtHomeScore", T.LongType()),
    ("HtAwayScore", T.LongType()),
    ("FinalHomeScore", T.LongType()),
    ("FinalAwayScore", T.LongType()),
    ("EventDate", T.StringType()),
    ("KickOffTime", T.StringType()),
    ("LeagueId", T.LongType()),
    ("SportId", T.LongType()),
    ("FirstOddsId", T.LongType()),
    ("LastOddsId", T.LongType()),
    ("FirstOdds1", T.DoubleType()),
    ("LastOdds1", T.DoubleType()),
    ("FirstOdds2", T.DoubleType()),
    ("LastOdds2", T.DoubleType()),
    ("FirstCom1", T.DoubleType()),
    ("FirstCom2", T.DoubleType()),
    ("FirstComx", T.DoubleType()),
    ("LastCom1", T.DoubleType()),
    ("LastCom2", T.DoubleType()),
    ("LastComx", T.DoubleType()),
    ("Winlost_SGD", T.DoubleType()),
    ("TurnOver_SGD", T.DoubleType()),
    ("ModifiedOn", T.StringType()),
]

TARGET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TARGET_COLUMNS])
TARGET_NAMES = [n for n, _ in TARGET_COLUMNS]
TARGET_TYPES = dict(TARGET_COLUMNS)

# Columns each feed owns in the target.
MATCH_COLUMNS = [
    "HomeId", "AwayId", "HtHomeScore", "HtAwayScore", "FinalHomeScore", "FinalAwayScore",
    "EventDate", "KickOffTime", "LeagueId", "SportId",
]
TOTAL_COLUMNS = ["Winlost_SGD", "TurnOver_SGD"]
OLDEST_ODDS_COLUMNS = ["FirstOddsId", "FirstOdds1", "FirstOdds2", "FirstCom1", "FirstCom2", "FirstComx"]
NEWEST_ODDS_COLUMNS = [
    "BetType", "LastOddsId", "LastOdds1", "LastOdds2", "LastCom1", "LastCom2", "LastComx", "ModifiedOn",
]
ODDS_COLUMNS = [c for c in TARGET_NAMES if c in OLDEST_ODDS_COLUMNS or c in NEWEST_ODDS_COLUMNS]


def _as_struct(schema: T.StructType | Mapping[str, T.DataType] | Iterable) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    if isinstance(schema, Mapping):
        return T.StructType([T.StructField(n, t, True) for n, t in schema.items()])
    try:
        return T.StructType([T.StructField(n, t, True) for n, t in schema])
    except (TypeError, ValueError) as exc:
        raise TypeError("a schema must be a StructType, a mapping or (name, type) pairs") from exc


def empty_from_schema(spark: SparkSession, schema=TARGET_SCHEMA) -> DataFrame:
    """A typed empty table, so that a schema can stand in for a merge base."""
    return spark.createDataFrame([], _as_struct(schema))


def ensure_df(spark: SparkSession, base) -> DataFrame:
    """Return ``base`` if it is a DataFrame, else an empty table of the schema it names."""
    if isinstance(base, DataFrame):
        return base
    return empty_from_schema(spark, base)


def validate_and_order(df: DataFrame, schema=TARGET_SCHEMA, *, allow_extras: bool = True) -> DataFrame:
    """Check ``df`` against ``schema`` and return schema columns first, extras after.

    A missing column is a ``ValueError``, then a column of another type (nullability
    aside) a ``TypeError``, then an extra column a ``ValueError`` if extras are forbidden.
    Values are never cast, padded or dropped, and no Spark job runs.
    """
    wanted = dict((f.name, f.dataType) for f in _as_struct(schema))
    found = dict((f.name, f.dataType) for f in df.schema)
    extras = found.keys() - wanted.keys()
    for error, fault, names in (
        (ValueError, "lacks", wanted.keys() - found.keys()),
        (TypeError, "has another type for", {c for c, _ in wanted.items() - found.items()}),
        (ValueError, "may not have", set() if allow_extras else extras),
    ):
        if names:
            raise error(f"the table {fault}: {', '.join(sorted(names))}")
    return df.select(*map(quoted, [*wanted, *(c for c in df.columns if c in extras)]))


def quoted(name: str) -> str:
    """A column name that Spark takes as it is, dots included."""
    return f"`{name}`"


def align_types(delta: DataFrame, base: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast ``columns`` of ``delta`` to the types they have in ``base``.

    Casts follow the session's ANSI setting, so a value that does not convert is an
    error rather than a silent null.  Columns already of the right type are untouched.
    """
    base_types = {f.name: f.dataType for f in base.schema.fields}
    delta_types = {f.name: f.dataType for f in delta.schema.fields}
    casts = {
        c: F.col(f"`{c}`").cast(base_types[c])
        for c in columns
        if c in base_types and c in delta_types and base_types[c] != delta_types[c]
    }
    return delta.withColumns(casts) if casts else delta


def ensure_key(base: DataFrame, delta: DataFrame, key: str = KEY) -> DataFrame:
    """``base`` with the key column of ``delta``; all its values are null if ``base`` had none."""
    try:
        key_type = delta.schema[key].dataType
    except KeyError:
        raise ValueError(f"no column {key!r} to merge by") from None
    return base if key in base.columns else base.select("*", typed_null(key_type).alias(key))


def typed_null(data_type: T.DataType) -> Column:
    return F.lit(None).cast(data_type)


def pad_columns(df: DataFrame, columns: Iterable[tuple[str, T.DataType]]) -> DataFrame:
    """Select ``columns`` in order, filling the ones ``df`` lacks with typed nulls."""
    present = set(df.columns)
    return df.select(
        *[F.col(f"`{n}`") if n in present else typed_null(t).alias(n) for n, t in columns]
    )


def union_by_name(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union-all by column name across different column sets.

    Shared columns take the type of ``first`` (the second side is cast to it before the
    union, so that the union never widens silently); columns of one side only are
    padded with nulls on the other.
    """
    second = align_types(second, first, [c for c in second.columns if c in first.columns])
    return first.unionByName(second, allowMissingColumns=True)
