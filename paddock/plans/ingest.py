"""From raw feed rows to processed tables.

``processed_rows`` renames, drops and derives columns; the fact helpers apply
the load rules (exact repeats once, NULL keys set aside, a delivery with two
different rows for one key rejected, lowest result id per race and driver).

Loading deliveries one after another into a keyed table leaves, for every
key, the row of the latest delivery that carried it.  ``replay_fact`` computes
that end state for any run of deliveries in one pass: exact repeats are
removed with a map-side combine, then one partitioning by the merge key (by
race for results) serves the per-delivery rules and the latest-row choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.feeds import DEFAULT_DATA_SOURCE, FeedSpec
from paddock.functions.columns import combine_date_time, concat_name, load_time, race_bucket
from paddock.sources.feeds import up_to


class DeliveryRejected(ValueError):
    """A delivery holds two different rows for one merge key."""


def processed_rows(spec: FeedSpec, raw: DataFrame, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Raw feed rows (with ``file_date``) as processed rows, without the load time."""
    cols: list[Column] = []
    for name in spec.raw_columns:
        if name in spec.dropped:
            continue
        if spec.name == "drivers" and name == "name":
            cols.append(concat_name(F.col("name.forename"), F.col("name.surname")).alias("name"))
        else:
            cols.append(F.col(name).alias(spec.processed_name(name)))
    if spec.name == "races":
        cols.append(combine_date_time(F.col("date"), F.col("time")).alias("race_timestamp"))
    cols += [F.lit(data_source).alias("data_source"), F.col("file_date")]
    return raw.select(*cols)


def with_load_time(rows: DataFrame, column: str = "ingestion_date") -> DataFrame:
    return rows.withColumn(column, load_time())


def null_key(spec: FeedSpec) -> Column:
    """True when any part of the merge key is NULL."""
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.merge_key])


def split_null_keys(spec: FeedSpec, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, rows set aside) for feeds that quarantine NULL keys."""
    if not spec.quarantine_null_keys:
        return rows, rows.limit(0)
    bad = null_key(spec)
    return rows.filter(~bad), rows.filter(bad)


def keep_lowest_id(spec: FeedSpec, rows: DataFrame, cluster: tuple[str, ...] = ()) -> DataFrame:
    """Among rows of one delivery sharing ``lowest_id_per``, keep the lowest id.

    ``cluster`` names columns determined by the key (such as a storage bucket)
    that the rows are already partitioned by; windows include them so that
    they need no further shuffle.
    """
    if not spec.lowest_id_per:
        return rows
    id_col = spec.merge_key[0]
    w = Window.partitionBy(*cluster, *spec.lowest_id_per, "file_date")
    return rows.withColumn("_lowest", F.min(id_col).over(w)).filter(F.col(id_col) == F.col("_lowest")).drop("_lowest")


def conflicting_deliveries(spec: FeedSpec, rows: DataFrame) -> DataFrame:
    """Deliveries holding two different rows for one key (rows already free of exact repeats)."""
    return (
        rows.groupBy(*spec.merge_key, "file_date")
        .count()
        .filter(F.col("count") > 1)
        .select("file_date")
        .distinct()
    )


def conflicting_dates(spec: FeedSpec, rows: DataFrame) -> DataFrame:
    """As ``conflicting_deliveries``, for rows that may repeat: only a hash of each row is compared."""
    content = F.xxhash64(*rows.columns)
    keyed = rows.groupBy(*spec.merge_key, "file_date").agg(F.min(content).alias("low"), F.max(content).alias("high"))
    return keyed.filter("low <> high").select("file_date").distinct()


def prepare_delivery_rows(spec: FeedSpec, rows: DataFrame, cluster: tuple[str, ...] = ()) -> DataFrame:
    """Per-delivery load rules for a fact, applied to one or many deliveries at once.

    ``rows`` are free of exact repeats.  Returns the loadable rows of
    deliveries that are not rejected.
    """
    loadable, _ = split_null_keys(spec, rows)
    loadable = keep_lowest_id(spec, loadable, cluster)
    if spec.reject_conflicts:
        loadable = without_rejected_deliveries(spec, loadable, rows.columns, cluster)
    return loadable


def without_rejected_deliveries(spec: FeedSpec, rows: DataFrame, columns: list[str], cluster: tuple[str, ...] = ()) -> DataFrame:
    """Drop every row of a delivery that holds two different rows for one key,
    and keep, per key, the row of the newest delivery left.

    The conflict count and the version number are windows over the key that
    share one sort by (key, delivery); with rows already partitioned by race
    they add no shuffle.  The rejected dates are derived from the same
    partitioned rows (Spark reuses that shuffle) and are at most one row per
    delivery, so they are broadcast.  Versions are numbered before the
    rejection so that the rejection stays above the shuffle.
    """
    key = [*cluster, *spec.merge_key]
    flagged = rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*key, "file_date"))).withColumn(
        "_version", F.dense_rank().over(Window.partitionBy(*key).orderBy("file_date"))
    )
    rejected = F.broadcast(flagged.filter(F.col("_copies") > 1).select("file_date").distinct())
    kept = flagged.join(rejected, "file_date", "left_anti")
    newest = F.max("_version").over(Window.partitionBy(*key))
    return kept.withColumn("_newest", newest).filter(F.col("_version") == F.col("_newest")).select(*columns)


def latest_per_key(rows: DataFrame, key: list[str] | tuple[str, ...], order: str = "file_date", cluster: tuple[str, ...] = ()) -> DataFrame:
    """The row with the greatest ``order`` value per key (last writer wins)."""
    w = Window.partitionBy(*cluster, *key).orderBy(F.col(order).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def replay_fact(
    spec: FeedSpec,
    raw_all: DataFrame,
    through: str | None = None,
    data_source: str = DEFAULT_DATA_SOURCE,
    bucket_width: int | None = None,
) -> DataFrame:
    """The processed fact table after loading every delivery up to ``through`` in date order.

    With ``bucket_width``, rows carry their storage bucket ``race_bucket`` and
    are range-partitioned by race, so each task holds a run of neighbouring
    races and writes few bucket folders with no further shuffle; otherwise
    they are hash-partitioned by race.
    """
    rows = processed_rows(spec, up_to(raw_all, through), data_source)
    # Exact repeats go first, with Spark's map-side combine, so a line repeated
    # many times never piles up in one task.  Then one partitioning by the
    # columns every later rule groups by serves them all.
    rows = rows.dropDuplicates()
    key = list(spec.shuffle_key)
    if bucket_width is None:
        rows = rows.repartition(*key)
    else:
        # Ranges of the key keep neighbouring races together, so each task writes few bucket folders.
        rows = rows.withColumn("race_bucket", race_bucket(F.col("race_id"), bucket_width)).repartitionByRange(*key)
    rows = prepare_delivery_rows(spec, rows)
    if not spec.reject_conflicts:
        # (Rejection already keeps only the newest row per key.)
        rows = latest_per_key(rows, spec.merge_key)
    return with_load_time(rows)


def quarantined_rows(spec: FeedSpec, raw_all: DataFrame, through: str | None = None, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Rows set aside for a NULL key part, repeated lines kept, with their delivery."""
    rows = processed_rows(spec, up_to(raw_all, through), data_source)
    _, bad = split_null_keys(spec, rows)
    return with_load_time(bad, "quarantined_at")


def dimension_snapshot(spec: FeedSpec, raw_delivery: DataFrame, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """A dimension delivery as the processed table: repeated rows once.

    Repeats are removed after the projection, so dropped columns (such as
    long urls) are never read.
    """
    return with_load_time(processed_rows(spec, raw_delivery, data_source).dropDuplicates())


def dimension_history(spec: FeedSpec, raw_all: DataFrame, data_source: str = DEFAULT_DATA_SOURCE) -> DataFrame:
    """Every delivery's processed snapshot, told apart by ``file_date``."""
    return processed_rows(spec, raw_all, data_source).dropDuplicates()
