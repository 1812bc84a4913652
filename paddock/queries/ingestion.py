"""Ingestion and delivery jobs, run against a fresh warehouse.

Each function takes ``(spark, source_dir)``; ``source_dir`` holds the archived
feeds.  A warehouse is created under the session's checkpoint folder, the job
runs, and the stored result is read back.  Jobs on one delivery first bring
the warehouse to the state of the deliveries before it (a one-pass backfill)
and then apply the delivery with the per-delivery job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock import config, feeds
from paddock.feeds import DEFAULT_DATA_SOURCE
from paddock.jobs import backfill as bf
from paddock.jobs.rebuild import rebuild_from_batches as rebuild_job
from paddock.jobs.warehouse import Warehouse
from paddock.jobs.withdraw import withdraw_delivery as withdraw_job
from paddock.plans import ingest
from paddock.plans.replay import Replay
from paddock.queries import replay_sql
from paddock.queries.checks import column_profile
from paddock.sources.feeds import delivery, delivery_dates, read_feed_table


def _warehouse(spark: SparkSession, source_dir: str, name: str, data_source: str) -> Warehouse:
    return Warehouse(spark, config.work_dir(spark, name), source_dir=source_dir, data_source=data_source)


def _dates(spark: SparkSession, source_dir: str) -> list[str]:
    return delivery_dates(config.prepare(spark), source_dir, feeds.ALL_FEEDS)


def _before(dates: list[str], file_date: str) -> str | None:
    earlier = [d for d in dates if d < file_date]
    return earlier[-1] if earlier else None


def _ingest_dimension(spark: SparkSession, source_dir: str, feed: str, file_date: str | None, data_source: str) -> DataFrame:
    wh = _warehouse(spark, source_dir, f"ingest-{feed}", data_source)
    spec = feeds.BY_NAME[feed]
    date = file_date or _dates(spark, source_dir)[-1]
    if wh.delivery_exists(date):
        wh.ingest_dimension(spec, date)
    if not wh.exists("processed", feed):
        # Nothing delivered yet: the table is empty, with its columns.
        return ingest.dimension_snapshot(spec, wh.raw_delivery(spec, date).limit(0), data_source)
    return wh.read("processed", feed)


def ingest_circuits(spark: SparkSession, source_dir: str, file_date: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed circuits after loading one delivery's snapshot (default: the last)."""
    return _ingest_dimension(spark, source_dir, "circuits", file_date, data_source)


def ingest_races(spark: SparkSession, source_dir: str, file_date: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed races after loading one delivery's snapshot, with the start as one timestamp."""
    return _ingest_dimension(spark, source_dir, "races", file_date, data_source)


def ingest_constructors(spark: SparkSession, source_dir: str, file_date: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed constructors after loading one delivery's snapshot."""
    return _ingest_dimension(spark, source_dir, "constructors", file_date, data_source)


def ingest_drivers(spark: SparkSession, source_dir: str, file_date: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed drivers after loading one delivery's snapshot, names flattened."""
    return _ingest_dimension(spark, source_dir, "drivers", file_date, data_source)


def _ingest_fact(spark: SparkSession, source_dir: str, feed: str, through: str | None, data_source: str) -> DataFrame:
    wh = _warehouse(spark, source_dir, f"ingest-{feed}", data_source)
    replay = Replay(spark, source_dir, through=through, data_source=data_source)
    bf.backfill_processed(wh, replay, (feed,))
    return wh.read("processed", feed)


def ingest_results(spark: SparkSession, source_dir: str, through: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed results after upserting every delivery up to ``through`` in date order."""
    return _ingest_fact(spark, source_dir, "results", through, data_source)


def ingest_pit_stops(spark: SparkSession, source_dir: str, through: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed pit stops after upserting every delivery; NULL-key rows set aside."""
    return _ingest_fact(spark, source_dir, "pit_stops", through, data_source)


def ingest_lap_times(spark: SparkSession, source_dir: str, through: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed lap times after upserting every delivery; NULL-key rows set aside."""
    return _ingest_fact(spark, source_dir, "lap_times", through, data_source)


def ingest_qualifying(spark: SparkSession, source_dir: str, through: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Processed qualifying after upserting every delivery; NULL-key rows set aside."""
    return _ingest_fact(spark, source_dir, "qualifying", through, data_source)


def _prepared(spark: SparkSession, source_dir: str, name: str, file_date: str | None, data_source: str, presentation: bool, whole_batches: bool = False):
    dates = _dates(spark, source_dir)
    date = file_date or dates[-1]
    wh = _warehouse(spark, source_dir, name, data_source)
    previous = _before(dates, date)
    if previous is not None:
        bf.backfill(wh, previous, presentation=presentation, whole_batches=whole_batches)
    return wh, date


def ingest_delivery(spark: SparkSession, source_dir: str, file_date: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load all eight feeds of one delivery (default: the last); row count per processed table."""
    wh, date = _prepared(spark, source_dir, "ingest-delivery", file_date, data_source, presentation=False)
    wh.ingest_delivery(date)
    return wh.processed_counts()


def transform_delivery(spark: SparkSession, source_dir: str, file_date: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Refresh the presentation tables for one ingested delivery; row count per table."""
    wh, date = _prepared(spark, source_dir, "transform-delivery", file_date, data_source, presentation=True)
    if wh.ingest_delivery(date):
        wh.transform_delivery(date)
    return wh.presentation_counts()


def process_batch(spark: SparkSession, source_dir: str, file_date: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Apply one delivery end to end; row count per processed and presentation table."""
    wh, date = _prepared(spark, source_dir, "process-batch", file_date, data_source, presentation=True, whole_batches=True)
    wh.process_batch(date)
    return wh.all_counts()


def rebuild_from_batches(spark: SparkSession, source_dir: str, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Replay every archived delivery in date order into empty zones; row count per table."""
    root = config.work_dir(spark, "rebuild")
    return rebuild_job(spark, root, source_dir=source_dir, data_source=data_source)


def withdraw_delivery(
    spark: SparkSession, source_dir: str, file_date: str = "2021-04-18", data_source: str = DEFAULT_DATA_SOURCE
) -> DataFrame:
    """Withdraw one delivery after all have been processed; per table, rows before and after and what changed."""
    wh = _warehouse(spark, source_dir, "withdraw", data_source)
    bf.backfill(wh, whole_batches=True)
    return withdraw_job(spark, wh.root, source_dir, file_date, data_source)


def load_landing_zone(spark: SparkSession, landing_root: str, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Load every dated folder of delivered CSV and JSON files; a profile of each stored column."""
    wh = Warehouse(spark, config.work_dir(spark, "landed"), landing_root=landing_root, data_source=data_source)
    bf.backfill(wh, presentation=False)
    profiles = [column_profile(spec.name, wh.read("processed", spec.name).drop("ingestion_date")) for spec in feeds.ALL_FEEDS if wh.exists("processed", spec.name)]
    return reduce(DataFrame.union, profiles)


#: Catalog database holding the raw copies of the feeds.
RAW_DATABASE = "f1_raw"


def load_raw_tables(spark: SparkSession, source_dir: str, file_date: str | None = None) -> DataFrame:
    """Copy one delivery of each feed unchanged into a raw catalog table named after the feed."""
    config.prepare(spark)
    date = file_date or _dates(spark, source_dir)[-1]
    location = config.work_dir(spark, "raw-db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {RAW_DATABASE} LOCATION '{location}'")
    counts = []
    for spec in feeds.ALL_FEEDS:
        rows = delivery(read_feed_table(spark, source_dir, spec), date).drop("file_date")
        table = f"{RAW_DATABASE}.{spec.name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        rows.write.format("parquet").saveAsTable(table)
        counts.append(spark.table(table).agg(F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for frame in counts[1:]:
        out = out.unionByName(frame)
    return out




# Expected-result SQL (DuckDB, over views named after the raw feeds): row counts after every delivery.
def _count(table_name: str, with_items: str, relation: str, where: str = "TRUE") -> str:
    return (
        f"SELECT '{table_name}' AS table_name, "
        f"CAST((WITH {with_items} SELECT count(*) FROM {relation} WHERE {where}) AS BIGINT) AS row_count"
    )


_LAST = "file_date = (SELECT file_date FROM last_delivery)"
_PROCESSED_COUNTS = [
    _count("circuits", replay_sql.DELIVERY_ROWS, "circuits_rows", _LAST),
    _count("races", replay_sql.DELIVERY_ROWS, "races_rows", _LAST),
    _count("constructors", replay_sql.DELIVERY_ROWS, "constructors_rows", _LAST),
    _count("drivers", replay_sql.DELIVERY_ROWS, "drivers_rows", _LAST),
    _count("results", replay_sql.DELIVERY_ROWS + "," + replay_sql.RESULTS, "results_final"),
    _count("pit_stops", replay_sql.PIT_STOPS, "pit_stops_final"),
    _count("lap_times", replay_sql.LAP_TIMES, "lap_times_final"),
    _count("qualifying", replay_sql.QUALIFYING, "qualifying_final"),
]
_PRESENTATION_COUNTS = [
    _count("race_results", replay_sql.RACE_RESULTS, "race_results"),
    _count("driver_standings", replay_sql.DRIVER_STANDINGS, "standings"),
    _count("constructor_standings", replay_sql.CONSTRUCTOR_STANDINGS, "standings"),
    _count("calculated_race_results", replay_sql.SCORED, "calculated"),
]
INGEST_DELIVERY_SQL = "\nUNION ALL\n".join(_PROCESSED_COUNTS)
TRANSFORM_DELIVERY_SQL = "\nUNION ALL\n".join(_PRESENTATION_COUNTS)
PROCESS_BATCH_SQL = "\nUNION ALL\n".join(_PROCESSED_COUNTS + _PRESENTATION_COUNTS)
REBUILD_FROM_BATCHES_SQL = PROCESS_BATCH_SQL
LOAD_RAW_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS table_name, count(*) AS row_count FROM {feed} "
    "WHERE file_date = (SELECT max(file_date) FROM (SELECT file_date FROM circuits UNION ALL SELECT file_date FROM races "
    "UNION ALL SELECT file_date FROM constructors UNION ALL SELECT file_date FROM drivers UNION ALL SELECT file_date FROM results "
    "UNION ALL SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times UNION ALL SELECT file_date FROM qualifying))"
    for feed in ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
)
