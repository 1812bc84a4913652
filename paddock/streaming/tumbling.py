"""Fixed-length batch windows anchored at a chosen instant.

Rows are assigned to windows ``[anchor + k*length, anchor + (k+1)*length)`` for
every integer ``k`` (before the anchor too) with Spark's ``window`` function,
whose ``startTime`` is the anchor's offset from the epoch modulo the length.
The window end, formatted ``yyyy-MM-dd`` in UTC, names the batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import format_batch_date

#: Batch length and anchor of the delivery schedule.
BATCH_LENGTH_HOURS = 166
BATCH_ANCHOR = "2022-07-18 00:00:00"


def window_offset_seconds(length_hours: float, anchor: str) -> int:
    """The anchor's offset from the epoch, modulo the window length, in seconds."""
    length = int(length_hours * 3600)
    instant = dt.datetime.fromisoformat(anchor).replace(tzinfo=dt.timezone.utc)
    return int(instant.timestamp()) % length


def tumbling_batches(df: DataFrame, ts_col: str, length_hours: float = BATCH_LENGTH_HOURS, anchor: str = BATCH_ANCHOR) -> DataFrame:
    """Adds ``window_start``, ``window_end`` and ``file_date`` (the end's UTC date)."""
    length = int(length_hours * 3600)
    offset = window_offset_seconds(length_hours, anchor)
    win = F.window(F.col(ts_col), f"{length} seconds", startTime=f"{offset} seconds")
    return (
        df.withColumn("_w", win)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .withColumn("file_date", format_batch_date(F.col("_w.end")))
        .drop("_w")
    )
