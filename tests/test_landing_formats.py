"""Deliveries in their delivered formats: CSV with and without header, JSON lines,
nested JSON, multi-line JSON files and folders, read from a dated landing folder."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paddock import feeds
from paddock.jobs.warehouse import FeedMissing, Warehouse
from paddock.sinks import parquet_tables as tables

FIRST = "2021-03-21"


def _json_value(v):
    if v is None:
        return None
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    if isinstance(v, dict):
        return {k: _json_value(x) for k, x in v.items()}
    return v


def _records(folder: str, feed: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, f"{feed}.parquet")).to_pylist()
    return [{k: _json_value(v) for k, v in r.items() if k != "file_date"} for r in rows if r["file_date"] == FIRST]


@pytest.fixture(scope="module")
def landing(spark, tiny):
    root = tempfile.mkdtemp(prefix="paddock-landing-")
    day = os.path.join(root, FIRST)
    os.makedirs(day)
    for feed in ("circuits", "races"):
        spec = feeds.BY_NAME[feed]
        rows = spark.read.parquet(os.path.join(tiny, f"{feed}.parquet")).filter(F.col("file_date") == FIRST).drop("file_date")
        path = os.path.join(root, "_csv", feed)
        rows.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
        part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
        os.rename(os.path.join(path, part), os.path.join(day, spec.file_name))
    for feed in ("constructors", "drivers", "results"):
        with open(os.path.join(day, feeds.BY_NAME[feed].file_name), "w") as out:
            for record in _records(tiny, feed):
                out.write(json.dumps(record) + "\n")
    with open(os.path.join(day, "pit_stops.json"), "w") as out:
        json.dump(_records(tiny, "pit_stops"), out, indent=2)
    qualifying = _records(tiny, "qualifying")
    os.makedirs(os.path.join(day, "qualifying"))
    for i in range(2):
        with open(os.path.join(day, "qualifying", f"qualifying_split_{i + 1}.json"), "w") as out:
            json.dump(qualifying[i::2], out, indent=2)
    laps = spark.read.parquet(os.path.join(tiny, "lap_times.parquet")).filter(F.col("file_date") == FIRST).drop("file_date")
    laps.repartition(3).write.option("header", False).csv(os.path.join(day, "lap_times"))
    return root


def test_missing_folder_is_a_quiet_success_and_missing_feed_an_error(spark, landing):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="paddock-wh-"), landing_root=landing)
    assert wh.process_batch("2030-01-01") is False
    partial = os.path.join(landing, "2021-03-28")
    os.makedirs(partial, exist_ok=True)
    with pytest.raises(FeedMissing):
        wh.raw_delivery(feeds.CIRCUITS, "2021-03-28")


def test_partial_rewrite_keeps_other_partitions(spark):
    path = tempfile.mkdtemp(prefix="paddock-k3-") + "/t"
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "p int, v string").write.partitionBy("p").parquet(path)
    before = {p: sorted(os.listdir(os.path.join(path, f"p={p}"))) for p in (1, 3)}
    tables.rewrite(spark, spark.createDataFrame([(2, "B")], "p int, v string"), path, path + "-staging", ["p"], partial=True)
    assert sorted(map(tuple, spark.read.parquet(path).select("p", "v").collect())) == [(1, "a"), (2, "B"), (3, "c")]
    assert {p: sorted(os.listdir(os.path.join(path, f"p={p}"))) for p in (1, 3)} == before
