"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  Sorting all
rows by fractional rank, (rank - 1/2) / rows of the source, interleaves the
sources in proportion; cutting that order into runs of equal length gives shards
whose row counts differ by one at most and whose mixtures match, however large
one source is.

Ranks come from small ranges of the sort key, each ranked on its own and moved
up by the number of rows in the ranges before it, so no task holds a whole
source or the whole table.  Everything is built-in Spark SQL.

Defined results: a null source is a source of its own; a null text has no bytes;
repeated rows are placed one by one; an empty table gives an empty result;
input columns of any name are carried in a struct, ``row``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.staging import staged, table

#: Rows that one range of the sort key holds on average.
RANGE_ROWS = 20_000


def _ranked(frame: DataFrame, group: list[str], range_: str, order: list[str], name: str) -> DataFrame:
    """``frame`` with ``name``, the place (from 1) of each row in its group by (range_, order)."""
    sizes = frame.groupBy(*group, range_).agg(F.count("*").alias("in_range"))
    # one row per range: few enough for a window over each group
    before = Window.partitionBy(*group).orderBy(range_).rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(
        sizes.select(*[F.col(g).alias(f"_{g}") for g in group], F.col(range_).alias("_range"), F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("start")),
        "range-starts",
    )
    match = F.col(range_) == F.col("_range")
    for g in group:
        match = match & F.col(g).eqNullSafe(F.col(f"_{g}"))
    place = F.row_number().over(Window.partitionBy(*group, range_).orderBy(*order))
    return frame.withColumn("place", place).join(starts, match).withColumn(name, F.col("start") + F.col("place")).select(*frame.columns, name)


def interleaved(docs: DataFrame, carry: list[str], shards: int = 8, seed: int = 17) -> DataFrame:
    """``row`` (the carried columns) with its shard and its slot there, both from 0.

    ``docs`` needs doc_id, text and source; ``carry`` may name any columns.
    """
    keyed = staged(
        docs.select(
            F.struct(*[docs[c] for c in carry]).alias("row"),
            docs["source"].alias("source"),
            F.xxhash64(docs["doc_id"], docs["text"], F.lit(seed)).alias("draw"),
            F.lit(0).alias("all"),
        ),
        "shuffled",
    )
    total = keyed.count()
    ranges = max(1, -(-total // RANGE_ROWS))
    # hashes spread evenly over the ranges, whatever their source
    keyed = keyed.withColumn("range", F.shiftrightunsigned("draw", 33) % ranges).withColumn("tie", F.xxhash64("draw", F.lit(seed)))
    ranked = _ranked(keyed, ["source"], "range", ["tie"], "rank")
    sizes = staged(keyed.groupBy(F.col("source").alias("its_source")).agg(F.count("*").alias("size")), "source-sizes")
    odd = 2 * F.col("rank") - 1
    fractions = staged(
        ranked.join(sizes, F.col("source").eqNullSafe(F.col("its_source"))).select(
            "row", "source", "draw", "all", (odd / (2 * F.col("size"))).alias("fraction"), F.expr(f"(2 * rank - 1) * {ranges} div (2 * size)").alias("slice")
        ),
        "fractional-ranks",
    )
    placed = _ranked(fractions, ["all"], "slice", ["fraction", F.xxhash64("source"), "draw"], "position")
    position = F.col("position") - 1
    shard = F.expr(f"((position - 1) * {shards}) div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard.cast("int")).select("row", "shard", (position - first).alias("slot"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts and equal mixtures."""
    docs = table(spark, source_dir, "documents")
    body = F.coalesce("text", F.lit(""))
    thin = docs.select("doc_id", "text", "source", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    return interleaved(thin, ["doc_id", "size", "text_crc32"]).select(
        "row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
