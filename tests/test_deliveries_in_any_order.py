"""Deliveries that arrive in parts, again, or after an interruption leave the same tables."""

import os

import pytest

from paddock import feeds
from paddock.jobs.backfill import backfill_processed
from paddock.jobs.warehouse import Warehouse
from paddock.plans.replay import Replay
from paddock.sinks import parquet_tables as tables


def rows_of(frame):
    kept = [c for c in frame.columns if c not in ("ingestion_date", "quarantined_at", "race_bucket")]
    return sorted(str(r) for r in frame.select(sorted(kept)).collect())


def test_replaying_the_first_delivery_changes_nothing(spark, tiny, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), source_dir=tiny)
    replay = Replay(spark, tiny)
    backfill_processed(warehouse, replay, ("results",))
    before = rows_of(warehouse.read("processed", "results"))
    warehouse.ingest_fact(feeds.RESULTS, replay.dates[0])
    assert rows_of(warehouse.read("processed", "results")) == before


def test_quarantined_rows_survive_the_next_delivery(spark, odd, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), source_dir=odd)
    dates = Replay(spark, odd).feed_dates("lap_times")
    backfill_processed(warehouse, Replay(spark, odd, through=dates[-2]), ("lap_times",))
    warehouse.ingest_fact(feeds.BY_NAME["lap_times"], dates[-1])
    assert rows_of(warehouse.read("quarantine", "lap_times")) == rows_of(Replay(spark, odd).quarantine("lap_times"))


def test_merging_twice_into_the_null_partition_keeps_its_rows(spark, tmp_path):
    path = os.path.join(tmp_path, "t")
    merge = lambda target, source: target.join(source, "id", "left_anti").unionByName(source)
    for i in range(3):
        source = spark.createDataFrame([(i, None), (10 + i, 2020)], "id int, year int")
        tables.merge_partitions(spark, path, source, "year", merge, f"{tmp_path}/staging")
    assert tables.read(spark, path).count() == 6


def test_a_resumed_run_takes_over_its_own_lock(spark, tmp_path):
    lock = f"{tmp_path}/lock"
    with open(lock, "w") as left_behind:
        left_behind.write("run-1")
    with pytest.raises(tables.WriterBusy), tables.exclusive(spark, lock, "run-2"):
        pass
    with tables.exclusive(spark, lock, "run-1"):
        assert os.path.exists(lock)
    assert not os.path.exists(lock)
