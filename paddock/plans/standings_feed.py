"""What each delivery changed in the standings, computed from differences.

A row version of race_results adds its points and wins to its season and group
when it arrives and takes them back when the next version of its key arrives.
Running sums of these differences give every state of a season without summing
its rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.differences import same_value
from paddock.plans.presentation import RACE_RESULTS_KEY

VALUES = ("points", "wins", "rank")


def season_states(rows: DataFrame, group: list[str]) -> DataFrame:
    """Points, wins and rank per season, group and delivery that touched the season.

    ``rows`` are every delivery's race_results rows, before merging.
    """
    following = F.lead("file_date").over(Window.partitionBy(*RACE_RESULTS_KEY).orderBy("file_date"))
    versions = rows.select("race_year", *group, "file_date", following.alias("ends"), "points", (F.col("position") == 1).cast("long").alias("wins"))
    versions = versions.filter(F.col("race_year").isNotNull()).fillna(0, ["wins"])
    change = lambda date, sign: F.struct(F.col(date).alias("t"), (sign * F.col("points")).alias("points"), (sign * F.col("wins")).alias("wins"), F.lit(sign).alias("rows"))
    changes = (
        versions.select("race_year", *group, F.explode(F.array(change("file_date", 1), change("ends", -1))).alias("c"))
        .select("race_year", *group, "c.*")
        .filter(F.col("t").isNotNull())
        .groupBy("race_year", *group, "t")
        .agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"), F.sum("rows").alias("rows"))
    )
    # every group has a state at each delivery that touched its season: at most one row per delivery
    touches = versions.groupBy("race_year").agg(F.collect_set("file_date").alias("touches"))
    member = Window.partitionBy("race_year", *group)
    states = (
        changes.join(touches, "race_year")
        .withColumns({"first": F.min("t").over(member), "own": F.collect_set("t").over(member)})
        .withColumn("fill", F.when(F.col("t") == F.col("first"), F.array_except("touches", "own")).otherwise(F.array().cast("array<string>")))
    )
    zero = [F.lit(0.0).alias("points"), F.lit(0).cast("long").alias("wins"), F.lit(0).cast("long").alias("rows")]
    unchanged = states.select("race_year", *group, F.explode("fill").alias("t"), *zero, "touches")
    so_far = member.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    totals = (
        states.select(*unchanged.columns)
        .union(unchanged)
        .withColumns({name: F.sum(name).over(so_far) for name in ("points", "wins", "rows")})
        .filter((F.col("rows") > 0) & F.array_contains("touches", F.col("t")))
    )
    best_first = Window.partitionBy("race_year", "t").orderBy(F.desc("points"), F.desc("wins"))
    return totals.select("race_year", *group, F.col("t").alias("file_date"), "points", "wins", F.rank().over(best_first).alias("rank"))


def standings_changes(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per delivery, the standings rows that are new or have other values, with old and new values."""
    before = Window.partitionBy("race_year", *group).orderBy("file_date")
    states = season_states(rows, group)
    compared = states.withColumns({f"old_{name}": F.lag(name).over(before) for name in VALUES})
    same = same_value(F.col("old_points"), F.col("points"), "double") & F.col("old_wins").eqNullSafe(F.col("wins")) & F.col("old_rank").eqNullSafe(F.col("rank"))
    values = [c for name in VALUES for c in (F.col(f"old_{name}"), F.col(name).alias(f"new_{name}"))]
    return compared.filter(~same).select("file_date", "race_year", *group, *values)
