"""Parquet tables addressed by path: full and partial rewrites, staged.

Plain Parquet has no atomic multi-file commit.  A full rewrite of a table
that the same plan reads is first written to a staging folder and only then
copied over the table, so a failure leaves the old files in place.  Partial
rewrites replace only the partitions present in the new rows (dynamic
overwrite, staged by Spark's commit protocol).  One writer per table is
assumed.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hpath = _fs(spark, path)
    fs.create(hpath, True).close()


class WriterBusy(RuntimeError):
    """Another writer holds the lock."""


@contextmanager
def exclusive(spark: SparkSession, lock_path: str, owner: str | None = None):
    """Hold a lock file while writing: creating it fails if another writer holds it.

    A run that was stopped leaves its lock behind; the same ``owner`` takes it over.

    The lock is created and removed by this process in the same run.
    """
    fs, hpath = _fs(spark, lock_path)
    try:
        stream = fs.create(hpath, False)
        stream.write(bytearray((owner or "").encode("utf-8")))
        stream.close()
    except Exception as exc:
        if not owner or _get_text(spark, lock_path) != owner:
            raise WriterBusy(f"another writer holds {lock_path}") from exc
    try:
        yield
    finally:
        fs.delete(hpath, False)


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


SCHEMA_FILE = "_schema.json"


def write(df: DataFrame, path: str, partition_by: Iterable[str] = (), mode: str = "overwrite", clustered: bool = False, dynamic: bool = False) -> None:
    """Write Parquet, split into folders by ``partition_by``.

    Rows are first clustered by the partition columns so that each task writes
    few files, and large partitions are split over several tasks; ``clustered``
    says the rows are already partitioned that way.  ``dynamic`` replaces only
    the partitions that have rows.
    The table's schema is kept beside the data (``_schema.json``, which
    readers skip), so a table that holds no rows yet still reads back typed.
    """
    parts = list(partition_by)
    if parts and not clustered:
        df = df.hint("rebalance", *parts)
    writer = df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)
    ordered = [f for f in df.schema.fields if f.name not in parts] + [df.schema[c] for c in parts]
    _put_text(df.sparkSession, os.path.join(path, SCHEMA_FILE), StructType(ordered).json())


def _put_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _get_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def read(spark: SparkSession, path: str) -> DataFrame:
    """A stored table, typed by its kept schema when there is one."""
    text = _get_text(spark, os.path.join(path, SCHEMA_FILE))
    if text is None:
        return spark.read.parquet(path)
    return spark.read.schema(StructType.fromJson(json.loads(text))).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions that ``df`` has rows for; others stay."""
    write(df, path, [partition_col], dynamic=True)


GENERATION_FILE = "_current"


def set_generation(spark: SparkSession, root: str, name: str) -> None:
    """Let readers of ``root`` use its finished generation ``name`` from now on."""
    _put_text(spark, os.path.join(root, GENERATION_FILE), name)


def current_generation(spark: SparkSession, root: str) -> str:
    """The folder of the newest finished generation, or ``root`` itself."""
    name = _get_text(spark, os.path.join(root, GENERATION_FILE))
    return os.path.join(root, name) if name else root


def rewrite(
    spark: SparkSession,
    next_rows: DataFrame,
    path: str,
    staging_root: str,
    partition_by: Iterable[str] = (),
    partial: bool = False,
) -> None:
    """Replace a table (or, with ``partial``, the partitions present) with ``next_rows``."""
    parts = list(partition_by)
    stage = os.path.join(staging_root, f"stage-{uuid.uuid4().hex[:12]}")
    write(next_rows, stage, parts)
    staged = read(spark, stage)
    if parts:
        staged = staged.select(*[c for c in staged.columns if c not in parts], *parts)
    writer = staged.write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts).option("partitionOverwriteMode", "dynamic" if partial else "static")
    writer.parquet(path)
    _put_text(spark, os.path.join(path, SCHEMA_FILE), staged.schema.json())
    remove_own(spark, stage)


def merge_partitions(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    partition_col: str,
    merge,
    staging_root: str,
    locate_keys: list[str] | None = None,
    also_touch: DataFrame | None = None,
    may_empty: bool = False,
    touched: Iterable | None = None,
) -> None:
    """Merge ``source`` into the partitions it touches with ``merge(target_slice, source)``.

    Creates the table from ``source`` when absent.  With ``locate_keys``, the
    partitions already holding those keys are rewritten too (for tables whose
    partition column is not part of the key); ``also_touch`` adds partition
    values that the merge may change without a source row; ``may_empty`` says
    the merge can remove rows (an upsert never empties a partition);
    ``touched`` names the source's partition values where they are known.

    Only touched partitions are rewritten, with dynamic partition overwrite:
    Spark writes them to its own staging folder and swaps them in when the job
    commits, so reading the same partitions in the plan is safe.  If the merge
    empties a partition, the table is rewritten whole (staged) so that the
    emptied partition disappears.
    """
    if not exists(spark, path):
        write(source, path, [partition_col])
        return
    target = read(spark, path)
    looked_up = [source.select(partition_col)] if touched is None else []
    if locate_keys:
        looked_up.append(target.join(source.select(*locate_keys), locate_keys, "left_semi").select(partition_col))
    if also_touch is not None:
        looked_up.append(also_touch.select(partition_col))
    values = set(touched or ())
    if looked_up:
        # bounded by the number of partitions, which are folders
        values.update(row[0] for row in reduce(DataFrame.union, looked_up).distinct().collect())
    # as literals, the values keep all other partitions from being read
    in_touched = F.coalesce(F.col(partition_col).isin(*(values - {None})), F.lit(None in values))
    target_slice = target.filter(in_touched)
    next_rows = merge(target_slice.select(*source.columns), source)
    next_rows = next_rows.select(*[c for c in next_rows.columns if c != partition_col], partition_col)
    if may_empty:
        filled = next_rows.select(F.col(partition_col).alias("_filled")).distinct()
        emptied = target_slice.select(partition_col).distinct().join(filled, F.col(partition_col).eqNullSafe(F.col("_filled")), "left_anti")
        if emptied.limit(1).count():
            untouched = target.filter(~in_touched).select(*next_rows.columns)
            rewrite(spark, untouched.unionByName(next_rows), path, staging_root, [partition_col])
            return
    (
        next_rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
