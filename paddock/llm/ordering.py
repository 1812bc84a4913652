"""Running totals over ordered groups of any size, none of them gathered in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.staging import staged


def sliced(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows in slices of that order, nulls first: rows of a lower ``slice`` come first.

    The rows are written first, because finding the ranges reads them once more.
    """
    ranges = staged(rows, f"{name}-unordered").repartitionByRange(*order)
    return staged(ranges.withColumn("slice", F.spark_partition_id()), name)


def running(rows: DataFrame, group: list[str], order: list[str], values: dict[str, Column], fold=F.sum, backwards: bool = False) -> DataFrame:
    """Adds, under their names, ``values`` folded over the group's rows up to this one, or from the end with ``backwards``.

    ``rows`` are ``sliced`` by the group's columns and then ``order``.  ``fold``
    is F.sum or F.bit_xor.  Every slice is folded on its own; what earlier slices
    hold of a group is added to the one group that a slice can continue.
    """
    by = F.desc if backwards else F.asc
    local = Window.partitionBy("slice", *group).orderBy(*map(by, order)).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy(by("slice")).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("slice", *group).agg(*[fold(value).alias(name) for name, value in values.items()])
    carried = totals.select("slice", *group, *[fold(name).over(before).alias(f"carried_{name}") for name in values]).dropna(subset=[f"carried_{name}" for name in values])
    # at most one row per slice
    carried = F.broadcast(carried.withColumnsRenamed({c: f"its_{c}" for c in ("slice", *group)}))
    same = [rows[c].eqNullSafe(carried[f"its_{c}"]) for c in ("slice", *group)]

    def both(name: str) -> Column:
        own, ahead = F.col(name), F.coalesce(f"carried_{name}", F.lit(0))
        return (own + ahead if fold is F.sum else own.bitwiseXOR(ahead)).alias(name)

    folded = rows.withColumns({name: fold(value).over(local) for name, value in values.items()})
    return folded.join(carried, same, "left").select(*[rows[c] for c in rows.columns], *map(both, values))
