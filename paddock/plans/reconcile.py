"""An account of every delivered fact row: what became of it when it was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.feeds import FeedSpec
from paddock.plans.ingest import null_key


def reconciliation(spec: FeedSpec, rows: DataFrame) -> DataFrame:
    """Per delivery of one feed, how its rows fared under the load rules, deliveries taken in date order.

    ``rows`` are the processed rows of all deliveries.  Rows are compared by a
    hash of their content, and only keys, hashes and counts are shuffled.
    """
    names = list(dict.fromkeys([*spec.merge_key, *spec.lowest_id_per, "file_date"]))
    lines = rows.groupBy(*names, F.xxhash64(*rows.columns).alias("content")).agg(F.count(F.lit(1)).alias("copies"))
    lines = lines.withColumn("aside", null_key(spec))
    if spec.lowest_id_per:
        id_col, same = spec.merge_key[0], Window.partitionBy(*spec.lowest_id_per, "file_date")
        lowest = F.min(F.when(~F.col("aside"), F.col(id_col))).over(same)
        lines = lines.withColumn("superseded", ~F.col("aside") & (F.col(id_col) > lowest))
    else:
        lines = lines.withColumn("superseded", F.lit(False))
    left = ~F.col("aside") & ~F.col("superseded")
    deliveries = lines.groupBy("file_date").agg(
        F.sum("copies").alias("delivered"),
        F.sum(F.when(F.col("aside"), F.col("copies")).otherwise(0)).alias("set_aside"),
        F.sum(F.when(~F.col("aside"), F.col("copies") - 1).otherwise(0)).alias("repeated"),
        F.count_if("superseded").alias("superseded"),
        F.count_if(left).alias("left"),
    )

    keys = lines.filter(left).groupBy(*spec.merge_key, "file_date").agg((F.count(F.lit(1)) > 1).alias("conflict"))
    rejected = keys.filter("conflict").select("file_date", F.lit(True).alias("failed")).distinct()
    first_seen = keys.join(F.broadcast(rejected), "file_date", "left_anti").groupBy(*spec.merge_key).agg(F.min("file_date").alias("file_date"))
    inserted = first_seen.groupBy("file_date").agg(F.count(F.lit(1)).alias("inserted"))

    # from here on, one row per delivery
    failed, added = F.coalesce("failed", F.lit(False)), F.coalesce("inserted", F.lit(0))
    so_far = Window.partitionBy("feed").orderBy("file_date")
    return (
        deliveries.join(rejected, "file_date", "left")
        .join(inserted, "file_date", "left")
        .select(
            F.lit(spec.name).alias("feed"),
            "file_date",
            "delivered",
            "set_aside",
            "repeated",
            "superseded",
            F.when(failed, F.col("left")).otherwise(0).alias("rejected"),
            added.alias("inserted"),
            F.when(failed, 0).otherwise(F.col("left") - added).alias("replaced"),
        )
        .withColumn("stored", F.sum("inserted").over(so_far))
    )
