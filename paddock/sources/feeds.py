"""Reading the raw feeds.

Two shapes of input are supported:

* a *feed table*: one Parquet dataset per feed holding every delivery, with a
  ``file_date`` column naming the delivery each row came in (this is how an
  archive of deliveries is usually kept);
* a *landing zone*: one folder per delivery, ``<root>/<yyyy-MM-dd>/``, holding
  the delivered CSV and JSON files in their original formats.

Either way a delivery is read with the feed's declared schema; nothing is
inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.feeds import FeedSpec


def declared_schema(spec: FeedSpec) -> StructType:
    return StructType.fromDDL(spec.raw_ddl)


def feed_table_path(source_dir: str, feed: str) -> str:
    return os.path.join(source_dir, f"{feed}.parquet")


def read_feed_table(spark: SparkSession, source_dir: str, spec: FeedSpec) -> DataFrame:
    """All deliveries of one feed, cast to the declared schema, plus ``file_date``."""
    raw = spark.read.parquet(feed_table_path(source_dir, spec.name))
    schema = declared_schema(spec)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], F.col("file_date").cast("string"))


def delivery(rows: DataFrame, file_date: str) -> DataFrame:
    """Rows of one delivery (a filter pushed down to the scan)."""
    return rows.filter(F.col("file_date") == F.lit(file_date))


def up_to(rows: DataFrame, file_date: str | None) -> DataFrame:
    """Rows of every delivery up to and including ``file_date`` (every delivery if None).

    A row without a delivery date belongs to no delivery and is never loaded.
    """
    delivered = F.col("file_date").isNotNull()
    return rows.filter(delivered if file_date is None else delivered & (F.col("file_date") <= F.lit(file_date)))


def delivery_dates(spark: SparkSession, source_dir: str, feeds: tuple[FeedSpec, ...]) -> list[str]:
    """Sorted distinct delivery dates across feeds.

    One row per delivery comes back to the driver: a list of dates, which
    stays small however large the deliveries are.
    """
    frames = [spark.read.parquet(feed_table_path(source_dir, s.name)).select("file_date") for s in feeds]
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return sorted(r.file_date for r in union.distinct().collect() if r.file_date is not None)


#: CSV as it is delivered: quotes are doubled inside quoted values, which may hold line breaks.
CSV_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true"}
#: Delivery folders of a landing zone, ``yyyy-MM-dd``.
DATE_FOLDERS = "-".join(["[0-9]" * 4, "[0-9]" * 2, "[0-9]" * 2])


def _read_files(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """The files of one feed in their delivered format, with the declared schema."""
    reader = spark.read.schema(declared_schema(spec))
    if spec.file_format in ("csv", "csv_folder"):
        return reader.options(**CSV_OPTIONS).option("header", spec.file_format == "csv").csv(path)
    if spec.file_format == "json_lines":
        return reader.json(path)
    if spec.file_format in ("json_multiline", "json_folder"):
        return reader.option("multiLine", True).json(path)
    raise ValueError(f"unknown file format {spec.file_format!r}")


def read_landing(spark: SparkSession, landing_root: str, file_date: str, spec: FeedSpec) -> DataFrame:
    """One delivery of one feed from ``<landing_root>/<file_date>/``, in its delivered format."""
    path = os.path.join(landing_root, file_date, spec.file_name)
    return _read_files(spark, path, spec).withColumn("file_date", F.lit(file_date))


def read_landed_feed(spark: SparkSession, landing_root: str, spec: FeedSpec) -> DataFrame:
    """All deliveries of one feed in one scan; ``file_date`` is the name of the delivery folder."""
    rows = _read_files(spark, os.path.join(landing_root, DATE_FOLDERS, spec.file_name), spec)
    folder = F.regexp_extract(F.col("_metadata.file_path"), rf".*/(\d{{4}}-\d{{2}}-\d{{2}})/{spec.file_name}", 1)
    return rows.select("*", folder.alias("file_date"))


def landed_dates(spark: SparkSession, landing_root: str, feeds: tuple[FeedSpec, ...]) -> list[str]:
    """Sorted dates of the delivery folders that hold a file of any of the feeds."""
    jvm = spark.sparkContext._jvm
    found = set()
    for spec in feeds:
        pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(landing_root, DATE_FOLDERS, spec.file_name))
        files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        found.update(f.getPath().getParent().getName() for f in files or [])
    return sorted(found)
