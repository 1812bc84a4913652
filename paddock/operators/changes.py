"""Row-level changes as functions from frames to a table's next state.

Merge conditions are conjunctions of key equalities.  Plain equality means a
NULL key part never matches, so such a source row is inserted again on every
replay; ingest jobs set those rows aside before merging.  A source with two
rows for one key is rejected, which keeps target keys unique.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKey(ValueError):
    """Several source rows would change one target row."""


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when two source rows share a key (an action over the source)."""
    dup = source.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateSourceKey(f"source rows share the key {dict(zip(keys, dup[0][: len(keys)]))}")


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str], check: bool = True) -> DataFrame:
    """Replace matched rows, insert new ones, keep the rest."""
    if check:
        assert_unique_keys(source, keys)
    kept = target.join(source.select(*keys), list(keys), "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def upsert_latest(target: DataFrame, source: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """``upsert_all``, except that a stored row with a greater ``order`` value stays."""
    mine = source.select(*keys, F.col(order).alias("_incoming"))
    newer = target.join(mine, list(keys)).filter(F.col(order) > F.col("_incoming")).select(*keys)
    return upsert_all(target, source.join(newer, list(keys), "left_anti"), keys, check=False)


def upsert_null_safe(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``upsert_all`` where NULL key parts compare equal (for grouped tables)."""
    src_keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = None
    for k in keys:
        part = target[k].eqNullSafe(src_keys[f"_k_{k}"])
        cond = part if cond is None else cond & part
    kept = target.join(src_keys, cond, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def upsert_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_match: Mapping[str, Column],
    on_insert: Mapping[str, Column],
    check: bool = True,
) -> DataFrame:
    """Set chosen columns on a match; insert chosen values otherwise.

    ``on_match`` and ``on_insert`` map target columns to expressions over the
    source columns (referenced by name); unlisted columns keep the target value
    on a match and are NULL on an insert.  A match is detected with a marker
    column, so an update to NULL is kept.
    """
    if check:
        assert_unique_keys(source, keys)
    src_cols = [c for c in source.columns if c not in keys]
    src = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in src_cols], F.lit(True).alias("_in_src"))
    tgt = target.withColumn("_in_tgt", F.lit(True))
    both = tgt.join(src, list(keys), "full_outer")

    # Expressions are written against source names; expose them under those names.
    renamed = both
    for c in src_cols:
        if c in target.columns:
            renamed = renamed.withColumnRenamed(c, f"_t_{c}")
        renamed = renamed.withColumnRenamed(f"_s_{c}", c)
    out = []
    matched = F.col("_in_tgt") & F.col("_in_src")
    inserted = F.col("_in_tgt").isNull()
    for c in target.columns:
        current = F.col(f"_t_{c}") if c in src_cols else F.col(c)
        dtype = target.schema[c].dataType
        value = current
        if c in on_match:
            value = F.when(matched, on_match[c].cast(dtype)).otherwise(value)
        insert_value = on_insert[c].cast(dtype) if c in on_insert else (F.col(c) if c in keys else F.lit(None).cast(dtype))
        value = F.when(inserted, insert_value).otherwise(value)
        out.append(value.alias(c))
    return renamed.select(*out)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key the target lacks; change nothing else."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``predicate`` is true; rows where it is false or NULL keep their values."""
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(predicate, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def merge_daily_extracts(
    days: Sequence[tuple[str, DataFrame]],
    keys: Sequence[str],
    columns: Sequence[str],
    created_col: str = "createdDate",
    updated_col: str = "updatedDate",
    target: DataFrame | None = None,
) -> DataFrame:
    """Merge daily extracts in order: a match sets ``columns`` and the update date,
    a new key is inserted with the creation date and no update date.

    Each day is ``(yyyy-MM-dd, rows)``; a day with two rows for one key raises.
    """
    state = target
    for day, rows in days:
        assert_unique_keys(rows, keys)
        stamp = F.to_date(F.lit(day))
        if state is None:
            state = rows.select(*keys, *columns, stamp.alias(created_col), F.lit(None).cast("date").alias(updated_col))
            continue
        state = upsert_columns(
            state,
            rows.select(*keys, *columns),
            keys,
            on_match={**{c: F.col(c) for c in columns}, updated_col: stamp},
            on_insert={**{c: F.col(c) for c in columns}, created_col: stamp},
            check=False,
        )
    return state
