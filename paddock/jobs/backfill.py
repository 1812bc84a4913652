"""Backfill a warehouse with the state a run of deliveries leaves, in one pass per table.

Loading deliveries one by one merges each into the stored tables; the end
state equals the one-pass computation of ``paddock.plans.replay``.  A backfill
writes that state directly (one write per table), after which the
per-delivery jobs carry on from the next delivery.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F

from paddock import feeds
from paddock.functions.columns import race_bucket
from paddock.jobs.warehouse import RACE_SEASONS, Warehouse
from paddock.plans.replay import Replay
from paddock.sinks import parquet_tables as tables


def backfill_processed(warehouse: Warehouse, replay: Replay, feed_names: tuple[str, ...] | None = None) -> None:
    names = feed_names or tuple(s.name for s in feeds.ALL_FEEDS)
    for name in names:
        spec = feeds.BY_NAME[name]
        path = warehouse.path("processed", name)
        if spec.kind == "dimension":
            tables.write(replay.dimension(name), path)
            continue
        # Already partitioned by bucket: written split by bucket with no further shuffle.
        tables.write(replay.fact(name, warehouse.bucket_width), path, ["race_bucket"], clustered=True)
        if spec.quarantine_null_keys:
            warehouse.quarantine(spec, replay.quarantine(name))


def backfill_race_results(warehouse: Warehouse, replay: Replay) -> None:
    """race_results with its index of seasons, and both standings."""
    tables.write(replay.race_results(), warehouse.path("presentation", "race_results"), ["race_year"])
    seasons = warehouse.read("presentation", "race_results").select("race_id", "race_year").distinct()
    tables.write(seasons, warehouse.path("presentation", RACE_SEASONS))
    tables.write(replay.driver_standings(), warehouse.path("presentation", "driver_standings"), ["race_year"])
    tables.write(replay.constructor_standings(), warehouse.path("presentation", "constructor_standings"), ["race_year"])


def backfill_presentation(warehouse: Warehouse, replay: Replay) -> None:
    backfill_race_results(warehouse, replay)
    scored = replay.calculated_race_results().withColumn("race_bucket", race_bucket(F.col("race_id"), warehouse.bucket_width))
    tables.write(scored, warehouse.path("presentation", "calculated_race_results"), ["race_bucket"])


def backfill(
    warehouse: Warehouse, through: str | None = None, presentation: bool = True, without: Iterable[str] = (), whole_batches: bool = False
) -> list[str]:
    """Write every table as deliveries up to ``through`` (default: all) leave it; returns those deliveries.

    ``without`` leaves deliveries out.  With ``whole_batches`` the presentation
    tables also skip deliveries in which a feed failed to load, as
    ``process_batch`` does.
    """

    def replay(skipped: Iterable[str]) -> Replay:
        return Replay(warehouse.spark, warehouse.source_dir, through, warehouse.data_source, warehouse.landing_root, skipped)

    loaded = replay(without)
    if not loaded.dates:
        return []
    backfill_processed(warehouse, loaded)
    if presentation:
        failed = loaded.failed_dates() if whole_batches else []
        backfill_presentation(warehouse, replay([*without, *failed]) if failed else loaded)
    return loaded.dates
