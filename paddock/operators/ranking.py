"""Ranking with ties: ``rank = 1 + number of rows ahead``.

``rank_desc`` never gathers a whole ranking into one task, whether it ranks
one season's groups or every group at once:

1. ties collapse first: one row per distinct score with its multiplicity
   (a partial aggregate, so a score shared by a third of the rows costs no
   more than any other);
2. the distinct scores are range-partitioned by (partition, score
   descending), so task ``i`` holds the ``i``-th slice of each ranking;
3. within a slice, a running sum gives the rows ahead inside the slice, and a
   small table of slice totals (one row per slice and partition value) gives
   the rows ahead in earlier slices;
4. the ranks of the distinct scores are joined back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, partition_by: list[str], order_by: list[str], name: str = "rank") -> DataFrame:
    """Standard competition rank by ``order_by`` descending within ``partition_by``.

    Rows equal on every ordering column share a rank and leave a gap; NULLs
    rank after every value.
    """
    keys = [*partition_by, *order_by]
    descending = [F.col(c).desc_nulls_last() for c in order_by]
    scores = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ties"))
    sliced = (
        scores.repartitionByRange(*[F.col(c).asc_nulls_first() for c in partition_by], *descending)
        .withColumn("_slice", F.spark_partition_id())
    )
    ahead_in_slice = F.sum("_ties").over(
        Window.partitionBy("_slice", *partition_by).orderBy(*descending).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = sliced.withColumn("_ahead_local", F.coalesce(ahead_in_slice, F.lit(0)))
    totals = sliced.groupBy("_slice", *partition_by).agg(F.sum("_ties").alias("_slice_rows"))
    # One row per slice and partition value: bounded by the slice count times the partition values.
    offsets = totals.withColumn(
        "_ahead_slices",
        F.coalesce(
            F.sum("_slice_rows").over(Window.partitionBy(*partition_by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_slice_rows")
    offsets = offsets.select("_slice", *[F.col(c).alias(f"_o_{c}") for c in partition_by], "_ahead_slices")
    ranked_scores = local.join(offsets, _null_safe(local, offsets, ["_slice", *partition_by], "_o_", skip=("_slice",))).select(
        *keys, (F.lit(1) + F.col("_ahead_slices") + F.col("_ahead_local")).cast("int").alias(name)
    )
    renamed = ranked_scores.select(*[F.col(c).alias(f"_r_{c}") for c in keys], name)
    return df.join(renamed, _null_safe(df, renamed, keys, "_r_")).drop(*[f"_r_{c}" for c in keys])


def _null_safe(left: DataFrame, right: DataFrame, columns: list[str], prefix: str, skip: tuple[str, ...] = ()) -> Column:
    """Equality of ``left[c]`` and ``right[prefix + c]`` for each column, NULL equal to NULL."""
    cond = None
    for c in columns:
        part = left[c] == right[c] if c in skip else left[c].eqNullSafe(right[f"{prefix}{c}"])
        cond = part if cond is None else cond & part
    return cond


def top_k_with_ties(ranked: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked at most ``k``; ties at the cut are all kept."""
    return ranked.filter(F.col(rank_col) <= F.lit(k))


def count_where(condition: Column) -> Column:
    """Number of rows meeting ``condition``; 0 (never NULL) when none do."""
    return F.count(F.when(condition, F.lit(1)))
