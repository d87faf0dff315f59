"""What the published match results tell: how each match changed, and how strong teams are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchfold.operators.schema import KEY
from matchfold.plans import reductions as R
from matchfold.sources.snapshots import reliable_checkpoint

PASSED_ON = 0.85
"""Share of a team's strength that goes to the teams it lost to."""
PASSES = 4
"""Times that strength is passed on between two checkpoints."""


def match_history(matches: DataFrame) -> DataFrame:
    """The periods during which each state of a match was the published one.

    Neighbouring versions with equal values are one period, which ends where the next begins.
    """
    versions = R.match_latest(matches.where("modifiedOn IS NOT NULL"), by=["modifiedOn"])
    values = [name for _, name in R.MATCH_FIELDS if name != KEY]
    own = Window.partitionBy(KEY).orderBy("modifiedOn")
    state = F.struct(*values)
    changed = versions.withColumn("__same", state.eqNullSafe(F.lag(state).over(own))).where("NOT __same")
    return changed.select(
        KEY, F.col("modifiedOn").alias("valid_from"), F.lead("modifiedOn").over(own).alias("valid_to"), *values)


def team_ratings(matches: DataFrame, precision: float = 1e-10) -> DataFrame:
    """Played, won and lost matches of every team, and its rating; all ratings sum to 1.

    Each team passes most of its strength on to the teams it lost to, by their shares of its
    losses, beside an equal amount that every team has.  This is repeated until no strength
    changes by more than ``precision`` of itself.  Ratings are shares of all strength, which
    is as if unbeaten teams passed theirs on to all.
    """
    latest = R.match_latest(matches).where("HomeId <> AwayId AND FinalHomeScore IS NOT NULL AND FinalAwayScore IS NOT NULL")
    margin = F.col("FinalHomeScore") - F.col("FinalAwayScore")
    sides = latest.select(F.inline(F.array(
        F.struct(F.col("HomeId").alias("TeamId"), F.col("AwayId").alias("rival"), margin.alias("margin")),
        F.struct(F.col("AwayId").alias("TeamId"), F.col("HomeId").alias("rival"), (-margin).alias("margin")),
    )))
    pairs = reliable_checkpoint(sides.groupBy("TeamId", "rival").agg(
        F.count("*").alias("played"),
        F.count(F.when(F.col("margin") > 0, 1)).alias("wins"),
        F.count(F.when(F.col("margin") < 0, 1)).alias("losses"),
    ))
    teams = reliable_checkpoint(pairs.groupBy("TeamId").agg(*[F.sum(c).alias(c) for c in ("played", "wins", "losses")]))
    share = PASSED_ON * F.col("lost") / F.col("losses")
    lost = reliable_checkpoint(pairs.where("losses > 0").select("TeamId", "rival", F.col("losses").alias("lost"))
                               .join(teams, "TeamId").select("TeamId", "rival", share.alias("share")))
    equal = teams.select("TeamId", F.lit(1.0).alias("strength"))
    strengths, change = equal, 1.0
    while change > precision:
        before = strengths.withColumnRenamed("strength", "before")
        for _ in range(PASSES):
            passed = lost.join(strengths, "TeamId").select(F.col("rival").alias("TeamId"), (F.col("strength") * F.col("share")).alias("strength"))
            strengths = passed.unionByName(equal).groupBy("TeamId").agg(F.sum("strength").alias("strength"))
        strengths = reliable_checkpoint(strengths)
        change = strengths.join(before, "TeamId").agg(F.max(1 - F.col("before") / F.col("strength"))).first()[0] or 0.0
    total = strengths.agg(F.sum("strength")).first()[0]
    return teams.join(strengths, "TeamId").select("TeamId", "played", "wins", "losses", (F.col("strength") / F.lit(total)).alias("rating"))
