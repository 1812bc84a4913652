"""Analysis reports over the archived feeds in ``source_dir``.

Each function takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet dataset per feed (``<feed>.parquet``, every delivery tagged with
``file_date``), and returns a DataFrame over the tables as they stand after
every delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import analysis
from paddock.plans.replay import Replay
from paddock.queries import replay_sql


def dominant_drivers(spark: SparkSession, source_dir: str, first_year: int = 2001, last_year: int = 2010, min_races: int = 50) -> DataFrame:
    """Drivers by mean score per top-ten finish over a period, best first."""
    scored = Replay(spark, source_dir).calculated_race_results()
    return analysis.dominance(scored, "driver_name", min_races, first_year, last_year).orderBy("avg_points", ascending=False)


def dominant_teams(spark: SparkSession, source_dir: str, first_year: int | None = None, last_year: int | None = None, min_races: int = 100) -> DataFrame:
    """Teams by mean score per top-ten finish, optionally over a period, best first."""
    scored = Replay(spark, source_dir).calculated_race_results()
    return analysis.dominance(scored, "team_name", min_races, first_year, last_year).orderBy("avg_points", ascending=False)


def ranked_drivers(spark: SparkSession, source_dir: str, min_races: int = 50) -> DataFrame:
    """All-time driver dominance with a rank by mean score."""
    scored = Replay(spark, source_dir).calculated_race_results()
    return analysis.ranked_dominance(scored, "driver_name", "driver_rank", min_races)


def ranked_teams(spark: SparkSession, source_dir: str, min_races: int = 100) -> DataFrame:
    """All-time team dominance with a rank by mean score."""
    scored = Replay(spark, source_dir).calculated_race_results()
    return analysis.ranked_dominance(scored, "team_name", "team_rank", min_races)


def top_driver_trend(spark: SparkSession, source_dir: str, k: int = 10, min_races: int = 50) -> DataFrame:
    """Yearly count, sum and mean score of the all-time top ``k`` drivers."""
    scored = Replay(spark, source_dir).calculated_race_results()
    return analysis.trend(scored, "driver_name", "driver_rank", k, min_races)


def top_team_trend(spark: SparkSession, source_dir: str, k: int = 5, min_races: int = 100) -> DataFrame:
    """Yearly count, sum and mean score of the all-time top ``k`` teams."""
    scored = Replay(spark, source_dir).calculated_race_results()
    return analysis.trend(scored, "team_name", "team_rank", k, min_races)


def driver_points_by_year(spark: SparkSession, source_dir: str, seasons: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Points and distinct race names per season and driver, ranked within the season."""
    return analysis.driver_points_by_year(Replay(spark, source_dir).race_results(), list(seasons))


def race_totals(spark: SparkSession, source_dir: str, season: int = 2020) -> DataFrame:
    """Row, race-name and points totals of one season of race results."""
    return analysis.race_totals(Replay(spark, source_dir).race_results(), season)


def season_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drivers ranked first in each season's final standings."""
    return analysis.season_leaders(Replay(spark, source_dir).driver_standings(), ["driver_name", "driver_nationality"])


def team_season_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams ranked first in each season's final standings."""
    return analysis.season_leaders(Replay(spark, source_dir).constructor_standings(), ["team"])


def results_in_year_ranges(spark: SparkSession, source_dir: str, ranges: tuple[tuple[int, int], ...] = ((1990, 1995), (2011, 2015))) -> DataFrame:
    """Race results of seasons inside any of several inclusive ranges."""
    rows = analysis.year_ranges_filter(Replay(spark, source_dir).race_results(), list(ranges))
    return rows.select("race_id", "driver_id", "race_year", "driver_name", "points", "position")


def results_for_seasons(spark: SparkSession, source_dir: str, seasons: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Race results of the listed seasons."""
    rows = analysis.seasons_filter(Replay(spark, source_dir).race_results(), list(seasons))
    return rows.select("race_id", "driver_id", "race_year", "driver_name", "points", "position")


# Expected-result SQL (DuckDB, over views named after the raw feeds) for the reports above.

def _dominance_sql(name: str, min_races: int, where: str = "TRUE") -> str:
    return f"""
    SELECT {name}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
           sum(calculated_points) / count(*) AS avg_points
    FROM calculated WHERE {where} GROUP BY {name} HAVING count(*) >= {min_races}"""


def _trend_sql(name: str, rank_col: str, k: int, min_races: int) -> str:
    return f"""
    , ranked AS (SELECT *, rank() OVER (ORDER BY avg_points DESC) AS {rank_col} FROM ({_dominance_sql(name, min_races)}))
    , chosen AS (SELECT {name} FROM ranked WHERE {rank_col} <= {k})
    SELECT race_year, {name}, count(*) AS total_races, CAST(sum(calculated_points) AS BIGINT) AS total_points,
           sum(calculated_points) / count(*) AS avg_points
    FROM calculated c WHERE EXISTS (SELECT 1 FROM chosen h WHERE h.{name} IS NOT DISTINCT FROM c.{name})
    GROUP BY race_year, {name}
    ORDER BY race_year, avg_points DESC"""


DOMINANT_DRIVERS_SQL = "WITH " + replay_sql.SCORED + _dominance_sql("driver_name", 50, "race_year BETWEEN 2001 AND 2010") + " ORDER BY avg_points DESC"
DOMINANT_TEAMS_SQL = "WITH " + replay_sql.SCORED + _dominance_sql("team_name", 100) + " ORDER BY avg_points DESC"
RANKED_DRIVERS_SQL = (
    "WITH " + replay_sql.SCORED
    + f" SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS driver_rank FROM ({_dominance_sql('driver_name', 50)})"
)
RANKED_TEAMS_SQL = (
    "WITH " + replay_sql.SCORED
    + f" SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS team_rank FROM ({_dominance_sql('team_name', 100)})"
)
TOP_DRIVER_TREND_SQL = "WITH " + replay_sql.SCORED + _trend_sql("driver_name", "driver_rank", 10, 50)
TOP_TEAM_TREND_SQL = "WITH " + replay_sql.SCORED + _trend_sql("team_name", "team_rank", 5, 100)
DRIVER_POINTS_BY_YEAR_SQL = "WITH " + replay_sql.RACE_RESULTS + """
    SELECT race_year, driver_name, sum(points) AS total_points, count(DISTINCT race_name) AS number_of_races,
           CAST(rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC) AS INTEGER) AS rank
    FROM race_results WHERE race_year IN (2019, 2020) GROUP BY race_year, driver_name"""
RACE_TOTALS_SQL = "WITH " + replay_sql.RACE_RESULTS + """
    SELECT count(*) AS row_count, count(race_name) AS race_name_count, count(DISTINCT race_name) AS distinct_race_names,
           sum(points) AS total_points
    FROM race_results WHERE race_year = 2020"""
SEASON_LEADERS_SQL = "WITH " + replay_sql.DRIVER_STANDINGS + """
    SELECT race_year, driver_name, driver_nationality, total_points, wins FROM standings WHERE rank = 1"""
TEAM_SEASON_LEADERS_SQL = "WITH " + replay_sql.CONSTRUCTOR_STANDINGS + """
    SELECT race_year, team, total_points, wins FROM standings WHERE rank = 1"""
RESULTS_IN_YEAR_RANGES_SQL = "WITH " + replay_sql.RACE_RESULTS + """
    SELECT race_id, driver_id, race_year, driver_name, points, position FROM race_results
    WHERE race_year BETWEEN 1990 AND 1995 OR race_year BETWEEN 2011 AND 2015"""
RESULTS_FOR_SEASONS_SQL = "WITH " + replay_sql.RACE_RESULTS + """
    SELECT race_id, driver_id, race_year, driver_name, points, position FROM race_results WHERE race_year IN (2019, 2020)"""
