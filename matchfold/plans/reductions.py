"""Feed reductions: each feed to one row per match, over a whole feed or per object.

Every reduction is a filter plus one grouped aggregate, so Spark runs a partial
aggregate in each map task before the shuffle: a match that holds a large share of
the rows is pre-reduced everywhere instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchfold.functions import betting as B
from matchfold.operators import filters, ordered
from matchfold.sources.snapshots import reliable_checkpoint

# Columns of the match feed copied into the table: (feed column, table column), in the
# order the match reduction emits them.
MATCH_FIELDS = [
    ("homeId", "HomeId"),
    ("awayId", "AwayId"),
    ("matchId", "MatchId"),
    ("eventDate", "EventDate"),
    ("kickOffTime", "KickOffTime"),
    ("finalHomeScore", "FinalHomeScore"),
    ("finalAwayScore", "FinalAwayScore"),
    ("htHomeScore", "HtHomeScore"),
    ("htAwayScore", "HtAwayScore"),
    ("leagueId", "LeagueId"),
    ("sportId", "SportId"),
]

ODDS_OUTPUT = [
    "MatchId", "BetType", "FirstOddsId", "LastOddsId",
    "FirstOdds1", "LastOdds1", "FirstOdds2", "LastOdds2",
    "FirstCom1", "FirstCom2", "FirstComx",
    "LastCom1", "LastCom2", "LastComx",
    "ModifiedOn",
]

# Columns each reduction reads; a feed object lacking one of them is an error.
BETS_REQUIRED = ["MatchId", "SportId", "Status", "Actual_Stake", "ActualRate", "Winlost"]
MATCH_REQUIRED = [f for f, _ in MATCH_FIELDS] + ["modifiedOn"]
ODDS_REQUIRED = ["matchId", "oddsId", "betType", "liveIndicator", "odds1", "odds2", "com1", "comX", "com2", "modifiedOn"]


# ---------------------------------------------------------------- bets


def settled_amounts(bets: DataFrame) -> DataFrame:
    """Kept bets with their turnover, house win/loss and a flag for non-numeric amounts."""
    return filters.filter_settled_bets(bets).withColumns({
        "__turnover": B.turnover("Actual_Stake", "ActualRate"),
        "__winloss": B.house_winloss("Actual_Stake", "Winlost", "ActualRate"),
        "__bad": B.bad_amount("Winlost").cast("int"),
    })


def settled_totals(bets: DataFrame) -> DataFrame:
    """Settled turnover and win/loss per match of objects known to hold numbers only."""
    return settled_amounts(bets).groupBy("MatchId").agg(
        F.sum("__turnover").alias("TurnOver_SGD"), F.sum("__winloss").alias("Winlost_SGD"))


def rejected_objects(bets: DataFrame) -> DataFrame:
    """``file_key`` and ``bad_rows`` of the objects with a settled amount that is no number.

    They are found in the raw feed, of which this reads four columns; nearly all rows go
    before the count.
    """
    bad = filters.filter_settled_bets(bets).where(B.bad_amount("Winlost"))
    return bad.groupBy("file_key").agg(F.count("*").alias("bad_rows"))


def drop_rejected_objects(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of all other objects: an anti-join with a short list moves no large object."""
    return rows.join(rejected.select("file_key"), "file_key", "left_anti")


@dataclass
class BetsReduction:
    """Per-object totals of accepted bets objects, and the objects set aside."""

    per_file: DataFrame   # file_key, MatchId, TurnOver_SGD, Winlost_SGD (accepted objects)
    rejected: DataFrame   # file_key, bad_rows (objects with a non-numeric amount)


def reduce_bets_by_file(bets: DataFrame, materialize: bool = False) -> BetsReduction:
    """Reduce the bets feed to one row per (object, match), rejecting bad objects whole.

    With ``materialize`` the reduced rows are checkpointed with a count of bad rows, so plans
    that use them several times (the fold reads them for deltas, decisions and the last
    accepted object) do not scan the feed again.
    """
    amounts = settled_amounts(bets)
    sums = [F.sum("__turnover").alias("TurnOver_SGD"), F.sum("__winloss").alias("Winlost_SGD")]
    if materialize:
        per_pair = reliable_checkpoint(amounts.groupBy("file_key", "MatchId").agg(*sums, F.sum("__bad").alias("bad_rows")))
        rejected = per_pair.groupBy("file_key").agg(F.sum("bad_rows").alias("bad_rows")).where("bad_rows > 0")
    else:
        per_pair = amounts.groupBy("file_key", "MatchId").agg(*sums)
        rejected = rejected_objects(bets)
    accepted = drop_rejected_objects(per_pair, rejected)
    return BetsReduction(accepted.select("file_key", "MatchId", "TurnOver_SGD", "Winlost_SGD"), rejected)


def bets_file_rollup(bets: DataFrame) -> DataFrame:
    """Settled turnover and win/loss per (object, match) of accepted objects."""
    return reduce_bets_by_file(bets).per_file


def bets_rollup(bets: DataFrame) -> DataFrame:
    """Settled turnover and win/loss per match over a whole feed (rejected objects left out)."""
    return (
        reduce_bets_by_file(bets).per_file.groupBy("MatchId")
        .agg(F.sum("TurnOver_SGD").alias("TurnOver_SGD"), F.sum("Winlost_SGD").alias("Winlost_SGD"))
    )


def rejected_bets_objects(bets: DataFrame) -> DataFrame:
    """file_key and bad_rows of bets objects whose kept rows carry a non-numeric amount."""
    return rejected_objects(bets)


def quarantine_bad_amounts(bets: DataFrame) -> DataFrame:
    """Per rejected object: all its rows, its bad rows and the smallest bad text.

    One conditional aggregate per object, so the feed is scanned once.
    """
    bad = B.settled_bet("SportId", "Status") & B.bad_amount("Winlost")
    per_object = bets.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(bad, 1)).alias("bad_rows"),
        F.min(F.when(bad, F.col("Winlost"))).alias("example"),
    )
    return per_object.where(F.col("bad_rows") > 0)


# ---------------------------------------------------------------- match results


def match_latest(matches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Latest version of each match (per ``by`` group), renamed to the table's columns.

    The version with the greatest ``modifiedOn`` (text order, null lowest) gives every
    value, nulls included; ties go to the row greatest in the output columns.
    """
    kept = filters.filter_match_sports(matches)
    latest = ordered.latest_per_key(kept, [*by, "matchId"], "modifiedOn", [f for f, _ in MATCH_FIELDS if f != "matchId"] )
    # matchId sits inside the tie-break order between awayId and eventDate; as a group
    # key it is equal within a group, so leaving it out of the struct changes nothing.
    return latest.select(*by, *[F.col(f).alias(t) for f, t in MATCH_FIELDS])


def match_file_latest(matches: DataFrame) -> DataFrame:
    return match_latest(matches, by=["file_key"])


def match_newest_non_null(matches: DataFrame) -> DataFrame:
    """Per match and column, the newest version's non-null value (no sport filter).

    Ties on ``modifiedOn`` go to the greatest value.
    """
    cols = ["sportId", "leagueId", "homeId", "awayId", "eventDate", "kickOffTime",
            "htHomeScore", "htAwayScore", "finalHomeScore", "finalAwayScore"]
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("modifiedOn", c))).alias(c)
        for c in cols
    ]
    return matches.groupBy("matchId").agg(*aggs, F.max("modifiedOn").alias("modifiedOn"))


# ---------------------------------------------------------------- odds


def odds_summary(ticks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Opening pre-match quote, closing live quote, market and last update per match.

    Ticks are ordered by ``modifiedOn`` (nulls first) then ``oddsId``.  Missing prices
    of the chosen tick, or a missing tick, give 0 (NaN stays NaN); ids stay null.
    """
    kept = filters.kept_ticks(ticks)
    order = ordered.ordering("modifiedOn", "oddsId")
    quote = F.struct("oddsId", "odds1", "odds2", "com1", "com2", "comX")
    agg = kept.groupBy(*by, "matchId").agg(
        ordered.first_by("betType", order).alias("BetType"),
        ordered.first_by(quote, order, B.pre_match()).alias("__first"),
        ordered.last_by(quote, order, B.in_play()).alias("__last"),
        F.max("modifiedOn").alias("ModifiedOn"),
    )
    zero = F.lit(0.0)

    def price(side: str, field: str):
        return F.coalesce(F.col(side).getField(field), zero)

    return agg.select(
        *by,
        F.col("matchId").alias("MatchId"),
        "BetType",
        F.col("__first.oddsId").alias("FirstOddsId"),
        F.col("__last.oddsId").alias("LastOddsId"),
        price("__first", "odds1").alias("FirstOdds1"),
        price("__last", "odds1").alias("LastOdds1"),
        price("__first", "odds2").alias("FirstOdds2"),
        price("__last", "odds2").alias("LastOdds2"),
        price("__first", "com1").alias("FirstCom1"),
        price("__first", "com2").alias("FirstCom2"),
        price("__first", "comX").alias("FirstComx"),
        price("__last", "com1").alias("LastCom1"),
        price("__last", "com2").alias("LastCom2"),
        price("__last", "comX").alias("LastComx"),
        "ModifiedOn",
    )


def odds_file_summary(ticks: DataFrame) -> DataFrame:
    return odds_summary(ticks, by=["file_key"])
