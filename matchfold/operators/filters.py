"""Row filters of the three feeds.  Each keeps rows unchanged and repeats repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchfold.functions import betting as B
from matchfold.functions.objects import has_prefix


def filter_settled_bets(bets: DataFrame) -> DataFrame:
    """Settled bets (WON, LOSE, DRAW; exact text) of the covered sports."""
    return bets.where(B.settled_bet("SportId", "Status"))


def filter_match_sports(matches: DataFrame) -> DataFrame:
    """Match versions of the covered sports; a null sport drops the row."""
    return matches.where(B.covered_sport("sportId"))


def filter_odds_markets(ticks: DataFrame) -> DataFrame:
    """Ticks of the 1X2 (5) and two-way (11) markets; placeholders are still kept."""
    return ticks.where(B.covered_market("betType"))


def drop_placeholder_quotes(ticks: DataFrame) -> DataFrame:
    """Drop placeholder ticks; a null test drops the tick too (SQL three-valued logic)."""
    return ticks.where(B.not_placeholder())


def kept_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks the odds reduction uses: covered markets, placeholders dropped."""
    return ticks.where(B.kept_quote())


def split_odds_phase(ticks: DataFrame) -> DataFrame:
    """oddsId, matchId and phase ('pre', 'live', or null for an unknown flag) per tick."""
    return ticks.select("oddsId", "matchId", B.phase("liveIndicator").alias("phase"))


def filter_by_prefix(objects: DataFrame, prefix: str = "", key: str = "file_key") -> DataFrame:
    """Objects whose key starts with ``prefix`` exactly; an empty prefix keeps all."""
    return objects.where(has_prefix(key, prefix)) if prefix else objects
