"""Tables written to the shared work folder, so later steps do not recompute them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from paddock.config import work_dir
from paddock.sinks.parquet_tables import remove_own

#: Folders written in each open ``scratch`` or ``step`` block, innermost last.
_open: list[list[str]] = []
#: Folders that the last ``step`` left for its result.
_left: list[str] = []


def staged(frame: DataFrame, name: str, keep: bool = False, compression: str = "snappy") -> DataFrame:
    """Write ``frame`` as Parquet under the session's shared checkpoint folder and read it back.

    The files survive lost executors, cut the lineage, and give the planner the
    true size of the table, so it broadcasts the table only when it is small.
    Inside a ``scratch`` block they last until its end; with ``keep`` they belong
    to what surrounds the block.  Tables that hold texts are best written with
    ``compression="zstd"``.
    """
    spark = frame.sparkSession
    path = work_dir(spark, name)
    if len(_open) > keep:
        _open[-1 - keep].append(path)
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside this block at its end, but for those staged with ``keep``."""
    _open.append([])
    try:
        yield
    finally:
        for path in _open.pop():
            remove_own(spark, path)


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """One step of a pipeline that writes each result before the next step starts.

    The tables staged inside serve the step's result, which may not have been
    computed yet, so they last until the next step.
    """
    while _left:
        remove_own(spark, _left.pop())
    _open.append([])
    try:
        yield
    finally:
        _left.extend(_open.pop())


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table of a corpus folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")
