"""Column expressions for the betting feeds: kept rows, amounts, placeholders, phases.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen
and can be pushed to the Parquet scan where Spark allows it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sports whose bets and match results feed the per-match table.
COVERED_SPORTS = [1, 2, 5, 8, 9, 10, 15]
# Bet statuses that count as settled; compared exactly (case and blanks matter).
SETTLED_STATUSES = ["WON", "LOSE", "DRAW"]
# Odds markets kept: 5 is 1X2, 11 is two-way.
COVERED_MARKETS = [5, 11]
# A price of exactly this value in all of a market's prices marks a placeholder quote.
PLACEHOLDER_PRICE = 0.01

# A plain decimal number: optional sign, digits, optional fraction (a point and
# digits) and exponent; no blanks, no thousands separators.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def covered_sport(col: str | Column = "SportId") -> Column:
    """True for the covered sports; null sport gives null, which drops the row in a filter."""
    return F.col(col).isin(COVERED_SPORTS) if isinstance(col, str) else col.isin(COVERED_SPORTS)


def settled_bet(sport: str = "SportId", status: str = "Status") -> Column:
    return covered_sport(sport) & F.col(status).isin(SETTLED_STATUSES)


def covered_market(bet_type: str = "betType") -> Column:
    return F.col(bet_type).isin(COVERED_MARKETS)


def _placeholder_parts() -> tuple[Column, Column]:
    p = F.lit(PLACEHOLDER_PRICE)
    type5 = (F.col("betType") == 5) & (F.col("com1") == p) & (F.col("comX") == p) & (F.col("com2") == p)
    type11 = (F.col("betType") == 11) & (F.col("odds1") == p) & (F.col("odds2") == p)
    return type5, type11


def placeholder_quote() -> Column:
    """True for a placeholder tick, under SQL three-valued logic.

    Type 5 with com1, comX and com2 all 0.01, or type 11 with odds1 and odds2 both 0.01.
    The comparison is exact on the stored doubles.
    """
    type5, type11 = _placeholder_parts()
    return type5 | type11


def not_placeholder() -> Column:
    """Written as ``NOT type5 AND NOT type11`` so that a null test drops the tick."""
    type5, type11 = _placeholder_parts()
    return ~type5 & ~type11


def kept_quote() -> Column:
    """A tick kept by the odds reduction: covered market and not a placeholder."""
    return covered_market() & not_placeholder()


def pre_match(live: str = "liveIndicator") -> Column:
    """True for a pre-match tick; null when the flag is unknown."""
    return F.col(live) == F.lit(False)


def in_play(live: str = "liveIndicator") -> Column:
    return F.col(live) == F.lit(True)


def phase(live: str = "liveIndicator") -> Column:
    """'pre', 'live', or null when the flag is null."""
    return F.when(F.col(live) == F.lit(False), F.lit("pre")).when(F.col(live) == F.lit(True), F.lit("live"))


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def bad_amount(text: str | Column = "Winlost") -> Column:
    """True when an amount text is non-null and not a plain decimal number."""
    c = F.col(text) if isinstance(text, str) else text
    return c.isNotNull() & ~is_plain_decimal(c)


def amount(col: str | Column) -> Column:
    """An amount as a double, null as 0.  NaN stays NaN.

    Text that is not a plain decimal number gives 0 here; objects holding such text
    are rejected whole before their amounts are used (see ``bad_amount``).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.try_cast("double"), F.lit(0.0))


def turnover(stake: str = "Actual_Stake", rate: str = "ActualRate") -> Column:
    """Stake times rate in the reporting currency, nulls as 0."""
    return amount(stake) * amount(rate)


def house_winloss(stake: str = "Actual_Stake", winlost: str = "Winlost", rate: str = "ActualRate") -> Column:
    """(stake - amount paid back) times rate: the house's result, nulls as 0."""
    return (amount(stake) - amount(winlost)) * amount(rate)


def as_tick_time(time: str) -> Column:
    """A timestamp without time zone as ticks write theirs, with six digits after the point."""
    text = F.col(time).cast("string")
    return F.rpad(F.when(F.length(text) == 19, F.concat(text, F.lit("."))).otherwise(text), 26, "0")
