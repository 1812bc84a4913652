"""Row-level changes on stored tables: insert-missing, update, delete, partition overwrite.

Each function takes ``(spark, source_dir)``, stores the table it changes in a
fresh warehouse, applies the change as a rewrite of the stored files and
reads the table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import config
from paddock.jobs.backfill import backfill_processed
from paddock.jobs.warehouse import Warehouse
from paddock.operators import changes
from paddock.plans import presentation
from paddock.plans.replay import Replay
from paddock.queries import replay_sql
from paddock.sinks import parquet_tables as tables

DRIVER_COLUMNS = ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality", "file_date"]
RESULT_COLUMNS = ["result_id", "race_id", "driver_id", "position", "points"]


def insert_missing(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """The first drivers snapshot plus the drivers it lacks from a newer one (default: the last)."""
    replay = Replay(spark, source_dir)
    target = replay.dimension("drivers", replay.feed_dates("drivers")[0]).select(*DRIVER_COLUMNS)
    source = replay.dimension("drivers", file_date).select(*DRIVER_COLUMNS).dropDuplicates(["driver_id"])
    return changes.insert_missing(target, source, ["driver_id"])


def _stored_results(spark: SparkSession, source_dir: str, name: str) -> Warehouse:
    wh = Warehouse(spark, config.work_dir(spark, name), source_dir=source_dir)
    backfill_processed(wh, Replay(spark, source_dir), ("results",))
    return wh


def update_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored results rescored ``11 - position`` for top-ten finishes, rewritten in place."""
    wh = _stored_results(spark, source_dir, "update-where")
    path = wh.path("processed", "results")
    current = tables.read(spark, path)
    top_ten = F.col("position") <= 10
    updated = changes.update_where(current, top_ten, {"points": (F.lit(11) - F.col("position")).cast("double")})
    tables.rewrite(spark, updated, path, wh.staging, ["race_bucket"])
    return wh.read("processed", "results").select(*RESULT_COLUMNS)


def delete_where(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored results without finishes below tenth; partitions left empty disappear."""
    wh = _stored_results(spark, source_dir, "delete-where")
    path = wh.path("processed", "results")
    current = tables.read(spark, path)
    kept = changes.delete_where(current, F.col("position") > 10)
    # A full overwrite of the stored files: partitions with no rows left are not written again.
    tables.rewrite(spark, kept, path, wh.staging, ["race_bucket"])
    return wh.read("processed", "results").select(*RESULT_COLUMNS)


def partition_overwrite(spark: SparkSession, source_dir: str, file_date: str = "2021-03-28") -> DataFrame:
    """race_results by season after overwriting the seasons present in delivery ``file_date``'s rows."""
    config.prepare(spark)
    replay = Replay(spark, source_dir)
    earlier = [d for d in replay.dates if d < file_date]
    path = config.work_dir(spark, "partition-overwrite")
    staging = path + "-staging"
    if earlier:
        target = Replay(spark, source_dir, through=earlier[-1]).race_results()
        tables.write(target, path, ["race_year"])
    incoming = replay.race_result_rows().filter(F.col("file_date") == file_date)
    incoming = presentation.latest_per_key(incoming, presentation.RACE_RESULTS_KEY)
    if tables.exists(spark, path):
        tables.rewrite(spark, incoming, path, staging, ["race_year"], partial=True)
    else:
        tables.write(incoming, path, ["race_year"])
    return tables.read(spark, path).select(*presentation.RACE_RESULTS_COLUMNS)


# Expected-result SQL (DuckDB, over views named after the raw feeds).
INSERT_MISSING_SQL = "WITH " + replay_sql.DELIVERY_ROWS + """,
first_delivery AS (SELECT min(file_date) AS file_date FROM drivers),
target AS (SELECT driver_id, driver_ref, number, code, name, dob, nationality, file_date FROM drivers_rows
           WHERE file_date = (SELECT file_date FROM first_delivery)),
source AS (SELECT driver_id, driver_ref, number, code, name, dob, nationality, file_date FROM drivers_rows
           WHERE file_date = (SELECT file_date FROM last_delivery))
SELECT * FROM target UNION ALL SELECT * FROM source WHERE driver_id NOT IN (SELECT driver_id FROM target)"""

UPDATE_WHERE_SQL = "WITH " + replay_sql.DELIVERY_ROWS + "," + replay_sql.RESULTS + """
SELECT result_id, race_id, driver_id, position,
       CASE WHEN position <= 10 THEN CAST(11 - position AS DOUBLE) ELSE points END AS points
FROM results_final"""

DELETE_WHERE_SQL = "WITH " + replay_sql.DELIVERY_ROWS + "," + replay_sql.RESULTS + """
SELECT result_id, race_id, driver_id, position, points FROM results_final WHERE NOT coalesce(position > 10, FALSE)"""


PARTITION_OVERWRITE_SQL = "WITH " + replay_sql.RACE_RESULTS + """,
incoming AS (SELECT * FROM race_result_rows WHERE file_date = '2021-03-28'),
stored AS (
    SELECT * FROM race_result_rows WHERE file_date < '2021-03-28'
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
)
SELECT * FROM incoming
UNION ALL SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.race_year IS NOT DISTINCT FROM s.race_year)"""
