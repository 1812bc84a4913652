"""Catalog objects over race results: tables, views and parameterised SQL.

Each function takes ``(spark, source_dir)``.  Catalog objects are created in
a database of their own whose files live under the session's checkpoint
folder, so runs never collide and no machine-local warehouse is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import config
from paddock.plans.presentation import RACE_RESULTS_COLUMNS
from paddock.plans.replay import Replay
from paddock.sinks import parquet_tables as tables
from paddock.sinks.catalog import fresh_database as database

#: Column list of race_results as a table declaration.
RACE_RESULTS_DDL = (
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, circuit_location STRING, "
    "driver_id BIGINT, driver_name STRING, driver_number INT, driver_nationality STRING, team STRING, "
    "grid INT, fastest_lap INT, race_time STRING, points DOUBLE, position INT, file_date STRING, created_date TIMESTAMP"
)

#: One season of race results, with the season bound as a named parameter.
SEASON_SQL = "SELECT * FROM {race_results} WHERE race_year = :season"


def create_table_as_select(spark: SparkSession, table: str, query: DataFrame) -> DataFrame:
    """Materialise ``query`` as a new Parquet catalog table; an existing name is an error."""
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists")
    view = f"ctas_source_{uuid.uuid4().hex[:8]}"
    query.createOrReplaceTempView(view)
    try:
        spark.sql(f"CREATE TABLE {table} USING parquet AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table)


def insert_select(spark: SparkSession, table: str, ddl: str, query: DataFrame) -> DataFrame:
    """Declare ``table`` if absent, then append ``query``'s rows by column position."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet")
    view = f"insert_source_{uuid.uuid4().hex[:8]}"
    query.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table)


def register_external(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Register Parquet files at ``location`` as a table; dropping it keeps the files."""
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
    return spark.table(table)


def season_of_race_results(spark: SparkSession, source_dir: str, season: int = 2020) -> DataFrame:
    return Replay(spark, source_dir).race_results().filter(F.col("race_year") == season).select(*RACE_RESULTS_COLUMNS)


def create_table_as_select_query(spark: SparkSession, source_dir: str, season: int = 2020) -> DataFrame:
    """A new catalog table holding one season of race results, read back."""
    db = database(spark)
    return create_table_as_select(spark, f"{db}.race_results_{season}", season_of_race_results(spark, source_dir, season))


def insert_select_query(spark: SparkSession, source_dir: str, season: int = 2020) -> DataFrame:
    """A declared race_results-shaped table after appending one season by position."""
    db = database(spark)
    return insert_select(spark, f"{db}.race_results_{season}", RACE_RESULTS_DDL, season_of_race_results(spark, source_dir, season))


def external_table(spark: SparkSession, source_dir: str, season: int = 2020, location: str | None = None) -> DataFrame:
    """One season stored at a chosen folder as a table, then dropped; rows read from the folder."""
    config.prepare(spark)
    location = location or config.work_dir(spark, "external")
    tables.write(season_of_race_results(spark, source_dir, season), location)
    db = database(spark)
    table = f"{db}.race_results_{season}"
    register_external(spark, table, location)
    spark.sql(f"DROP TABLE {table}")
    return tables.read(spark, location)


def session_views(spark: SparkSession, source_dir: str, season: int = 2020) -> DataFrame:
    """race_results as a session view, an application-wide view and a stored view; one season via the stored view."""
    config.prepare(spark)
    db = database(spark)
    Replay(spark, source_dir).race_results().write.format("parquet").saveAsTable(f"{db}.race_results")
    suffix = db.split("_")[-1]
    spark.table(f"{db}.race_results").createOrReplaceTempView(f"v_race_results_{suffix}")
    spark.table(f"{db}.race_results").createOrReplaceGlobalTempView(f"gv_race_results_{suffix}")
    spark.sql(f"CREATE OR REPLACE VIEW {db}.pv_race_results AS SELECT * FROM {db}.race_results")
    return spark.sql(f"SELECT * FROM {db}.pv_race_results WHERE race_year = :season", args={"season": season}).select(*RACE_RESULTS_COLUMNS)


def parameterized_sql(spark: SparkSession, source_dir: str, season=2020) -> DataFrame:
    """Race results of season ``season``, bound as a SQL parameter, never spliced into the text."""
    race_results = Replay(spark, source_dir).race_results()
    return spark.sql(SEASON_SQL, args={"season": season}, race_results=race_results).select(*RACE_RESULTS_COLUMNS)
