"""How a season unfolds: leaders after each round, and team-mates compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.intervals import blocks_at, covering_blocks
from paddock.operators.ranking import count_where
from paddock.plans.presentation import DRIVER_GROUP


def calendar(races: DataFrame) -> DataFrame:
    """Year and round of every race, from the latest delivery that holds it."""
    latest = F.max_by(F.struct("race_year", "round"), "file_date")
    return races.groupBy("race_id").agg(latest.alias("r")).select("race_id", "r.race_year", "r.round")


def title_race(race_results: DataFrame, races: DataFrame) -> DataFrame:
    """Who leads each season after each of its rounds, and by how many points.

    A driver's totals hold from one of their rounds to the next, so a leader who
    skips a round stays in the lead.
    """
    rounds = calendar(races).select("race_id", "round")
    scores = (
        race_results.filter(F.col("race_year").isNotNull())
        .join(rounds.filter(F.col("round").isNotNull()), "race_id")
        .groupBy("race_year", "round", *DRIVER_GROUP)
        .agg(F.sum("points").alias("points"), count_where(F.col("position") == 1).alias("wins"))
    )
    places = scores.select("race_year", "round").distinct()
    places = places.withColumn("place", F.row_number().over(Window.partitionBy("race_year").orderBy("round")) - 1)

    by_round = Window.partitionBy("race_year", *DRIVER_GROUP).orderBy("place")
    so_far = lambda name: F.sum(name).over(by_round.rowsBetween(Window.unboundedPreceding, 0))
    totals = scores.join(places, ["race_year", "round"]).select(
        "race_year", *DRIVER_GROUP, F.struct(so_far("points").alias("points"), so_far("wins").alias("wins")).alias("total"),
        "place", F.lead("place").over(by_round).alias("next_place"),
    )
    totals = totals.select("race_year", *DRIVER_GROUP, "total", F.explode(covering_blocks(F.col("place"), F.col("next_place"))).alias("b"))
    block = ["race_year", "b"]
    # the two best different totals of a block are enough to know the best two after a round
    best_first = Window.partitionBy(*block).orderBy(F.desc("total"))
    best = totals.select(*block, "total").distinct().withColumn("n", F.row_number().over(best_first)).filter("n <= 2")
    asked = places.select("race_year", "round", F.explode(blocks_at(F.col("place"))).alias("b"))
    standing = asked.join(best, block).groupBy("race_year", "round").agg(F.sort_array(F.collect_set("total"), asc=False).alias("t"))
    standing = standing.select("race_year", "round", F.get("t", F.lit(0)).alias("total"), F.get("t", F.lit(1)).alias("second"))
    leaders = asked.join(standing, ["race_year", "round"]).join(totals, [*block, "total"])
    return leaders.select(
        "race_year", "round", *DRIVER_GROUP, F.col("total.points").alias("total_points"), F.col("total.wins").alias("wins"),
        (F.col("total.points") - F.col("second.points")).alias("lead"),
    )


def counted_rows(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """One row per race and driver: that of the latest delivery, then with the lowest id."""
    newest = F.max_by(F.struct(*columns), F.struct("file_date", -F.col(id_col)))
    return rows.groupBy("race_id", "driver_id").agg(newest.alias("r")).select("race_id", "driver_id", "r.*")


def team_mate_duels(results: DataFrame, qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, team and pair of team-mates: races shared, and how often each was ahead.

    Pairs are formed inside each race and team, whose drivers are few.
    """
    finished = counted_rows(results, "result_id", ["constructor_id", "position"])
    qualified = counted_rows(qualifying, "qualifying_id", ["position"]).withColumnRenamed("position", "start")
    driver = F.struct("driver_id", "position", "start")
    teams = (
        finished.join(calendar(races).filter(F.col("race_year").isNotNull()), "race_id")
        .join(qualified, ["race_id", "driver_id"], "left")
        .groupBy("race_id", "race_year", "constructor_id")
        .agg(F.sort_array(F.collect_list(driver)).alias("d"))
        .filter(F.size("d") > 1)
    )
    after = lambda i: F.slice("d", i + 2, F.size("d"))
    pairs = F.flatten(F.transform("d", lambda a, i: F.transform(after(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    def ahead(name: str, one: str, other: str) -> Column:
        return count_where(F.col(f"{one}.{name}") < F.col(f"{other}.{name}"))

    return (
        teams.select("race_year", "constructor_id", F.explode(pairs).alias("p"))
        .select("race_year", "constructor_id", "p.*")
        .groupBy("race_year", "constructor_id", F.col("a.driver_id").alias("driver_a"), F.col("b.driver_id").alias("driver_b"))
        .agg(
            F.count(F.lit(1)).alias("races"),
            ahead("position", "a", "b").alias("finish_a"),
            ahead("position", "b", "a").alias("finish_b"),
            ahead("start", "a", "b").alias("qualifying_a"),
            ahead("start", "b", "a").alias("qualifying_b"),
        )
    )
