"""Presentation tables: race results, standings and scored finishes.

Each table is defined per delivery ``d`` (the rows ``d`` brings, joined to the
dimension snapshots of ``d``) and then merged into the stored table.  The
``*_replay`` functions compute the table left by merging every delivery in
date order, in one plan over all deliveries at once: the per-delivery joins
become joins on ``(id, file_date)`` and the merge becomes a choice of the
latest (or first) row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import load_time, points_as_int, position_score
from paddock.operators.ranking import count_where, rank_desc
from paddock.plans.ingest import latest_per_key

RACE_RESULTS_KEY = ["race_id", "driver_id"]
RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id", "driver_name",
    "driver_number", "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
    "file_date", "created_date",
]
SCORED_KEY = ["driver_id", "race_id"]
SCORED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points", "calculated_points",
    "created_date", "updated_date",
]
DRIVER_GROUP = ["driver_name", "driver_nationality"]
TEAM_GROUP = ["team"]


def race_result_rows(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Results joined to the race, circuit, driver and team of the same delivery.

    Inputs are processed rows carrying ``file_date``; unmatched results drop out.
    """
    r = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap", F.col("time").alias("race_time"), "points", "position", "file_date")
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"), F.col("race_timestamp").alias("race_date"), "circuit_id", "file_date")
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), "file_date")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"), "file_date")
    co = constructors.select("constructor_id", F.col("name").alias("team"), "file_date")
    joined = (
        r.join(ra, ["race_id", "file_date"])
        .join(ci, ["circuit_id", "file_date"])
        .join(dr, ["driver_id", "file_date"])
        .join(co, ["constructor_id", "file_date"])
    )
    return joined.withColumn("created_date", load_time()).select(*RACE_RESULTS_COLUMNS)


def race_results_replay(rows: DataFrame) -> DataFrame:
    """race_results after upserting every delivery's rows by (race_id, driver_id)."""
    return latest_per_key(rows, RACE_RESULTS_KEY).select(*RACE_RESULTS_COLUMNS)


def scored_rows(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Top-ten finishes of each delivery, scored ``11 - position``, joined to its snapshots."""
    r = results.filter(F.col("position") <= 10).select("race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    ra = races.select("race_id", "race_year", "file_date")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), "file_date")
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), "file_date")
    joined = r.join(dr, ["driver_id", "file_date"]).join(co, ["constructor_id", "file_date"]).join(ra, ["race_id", "file_date"])
    return joined.select(
        "race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
        points_as_int(F.col("points")).alias("points"),
        position_score(F.col("position")).alias("calculated_points"),
        "file_date",
    )


def scored_replay(scored: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """calculated_race_results after merging every delivery's scored rows.

    A match changes only position, points and calculated_points (and sets the
    update time); race_year, team and driver name keep the values of the insert.
    With ``results`` given (every delivery's processed results), a stored row
    whose result a delivery carries outside the top ten is deleted, and a later
    top-ten finish inserts it afresh.
    """
    events = scored
    if results is not None:
        dropped = (
            results.filter(F.col("position").isNull() | (F.col("position") > 10))
            .groupBy(*SCORED_KEY)
            .agg(F.max("file_date").alias("_last_drop"))
        )
        events = (
            scored.join(dropped, SCORED_KEY, "left")
            .filter(F.col("_last_drop").isNull() | (F.col("file_date") > F.col("_last_drop")))
            .drop("_last_drop")
        )
    first = F.struct("race_year", "team_name", "driver_name")
    last = F.struct("position", "points", "calculated_points")
    merged = events.groupBy(*SCORED_KEY).agg(
        F.min_by(first, "file_date").alias("_first"),
        F.max_by(last, "file_date").alias("_last"),
        F.count(F.lit(1)).alias("_merges"),
    )
    now = load_time()
    return merged.select(
        F.col("_first.race_year").alias("race_year"),
        F.col("_first.team_name").alias("team_name"),
        "driver_id",
        F.col("_first.driver_name").alias("driver_name"),
        "race_id",
        F.col("_last.position").alias("position"),
        F.col("_last.points").alias("points"),
        F.col("_last.calculated_points").alias("calculated_points"),
        now.alias("created_date"),
        F.when(F.col("_merges") > 1, now).cast("timestamp").alias("updated_date"),
    )


def standings_of(rows: DataFrame, group: list[str]) -> DataFrame:
    """Standings of the given race_results rows: points, wins and rank per season and group."""
    totals = rows.filter(F.col("race_year").isNotNull()).groupBy("race_year", *group).agg(
        F.sum("points").alias("total_points"), count_where(F.col("position") == 1).alias("wins")
    )
    return rank_desc(totals, ["race_year"], ["total_points", "wins"])


def standings_replay(rows: DataFrame, group: list[str]) -> DataFrame:
    """Standings after every delivery recomputed the seasons it touched, in date order.

    ``rows`` are every delivery's race_results rows (with ``file_date``).  A row
    version is live from its delivery until the next delivery of its key.  Each
    (season, group) keeps the values computed by the last delivery that touched
    the season while the group had live rows, so only those (season, delivery)
    states are computed.  Points and wins are summed per group and lifetime
    first; everything after that works on these few sums.
    """
    next_delivery = F.lead("file_date").over(Window.partitionBy(*RACE_RESULTS_KEY).orderBy("file_date"))
    spans = (
        rows.select("race_year", *group, "points", "position", "file_date", next_delivery.alias("valid_to"))
        .filter(F.col("race_year").isNotNull())
        .groupBy("race_year", *group, "file_date", "valid_to")
        .agg(F.sum("points").alias("points"), count_where(F.col("position") == 1).alias("wins"))
    )
    season, member = Window.partitionBy("race_year"), Window.partitionBy("race_year", *group)

    def before_end(t: Column) -> Column:
        return F.col("valid_to").isNull() | (t < F.col("valid_to"))

    states = (
        spans.withColumn("touches", F.collect_set("file_date").over(season))
        .withColumn("last_touch", F.array_max(F.filter("touches", before_end)))
        .withColumn("t", F.max("last_touch").over(member))
        .withColumn("needed", F.collect_set("t").over(season))
    )
    live = F.filter("needed", lambda t: (F.col("file_date") <= t) & before_end(t))
    totals = (
        states.select("race_year", *group, "points", "wins", F.explode(live).alias("t"))
        .groupBy("race_year", "t", *group)
        .agg(F.sum("points").alias("total_points"), F.sum("wins").alias("wins"))
    )
    # one row per team or driver: a season's few sums already lie in one task
    best_first = Window.partitionBy("race_year", "t").orderBy(F.desc_nulls_last("total_points"), F.desc_nulls_last("wins"))
    ranked = totals.withColumn("rank", F.rank().over(best_first))
    final = latest_per_key(ranked, ["race_year", *group], order="t")
    return final.select("race_year", *group, "total_points", F.col("wins").cast("long").alias("wins"), "rank")


def affected_rows(race_results: DataFrame, file_date: str) -> DataFrame:
    """All rows of the seasons that delivery ``file_date`` touched, from every delivery."""
    seasons = race_results.filter((F.col("file_date") == file_date) & F.col("race_year").isNotNull()).select("race_year").distinct()
    return race_results.join(seasons, "race_year", "left_semi").select(*race_results.columns)
