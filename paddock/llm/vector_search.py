"""Approximate nearest neighbours with a forest of hash-prefix trees.

Every vector gets one long hash string per tree, a bit per random hyperplane.  A
tree is nothing but the sorted array of these strings, cut into blocks over the
cluster.  A query descends to the strings that share its longest prefix; all
trees then ascend together, one bit at a time, until they hold enough
candidates, a set share of the index, and of a small index all.  Candidates are scored exactly.

Largest inner products become nearest directions by lifting the stored vectors
onto a sphere with one more component.  Equal vectors are stored once, with the
smallest ids that any answer can need.

Defined results: vectors that are null, zero, or hold null or non-finite
components take no part; shorter vectors count as filled up with zeros; repeated
rows are one vector; an empty table gives an empty result; extra columns do not
matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.staging import staged, table

BITS = 63
#: Bits that a descent compares at most; prefixes of this length hold few entries.
LEVELS = 12
#: Stored entries, and queries, that one block holds at most on average.
BLOCK_ROWS = 20_000
#: Entries, counted over all trees, that a query meets at least; smaller indexes are searched whole.
LEAST_ENTRIES = 6000


def usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def planes(trees: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, trees * BITS)).astype(np.float32)


def hash_strings(points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """One non-negative 63-bit integer per row and tree; sorting them sorts the bit strings."""
    signs = (points.astype(np.float32) @ directions > 0).reshape(len(points), -1, BITS)
    padded = np.concatenate([np.zeros((*signs.shape[:2], 1), bool), signs], axis=2)
    return np.packbits(padded, axis=2).view(">i8")[:, :, 0].astype(np.int64)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def _entries(frame: DataFrame, size: int, norm: float, trees: int, seed: int, queries: bool) -> DataFrame:
    """(tree, code, id, vector) for every vector and tree."""

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        directions = planes(trees, size + 1, seed)
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.iloc[first : first + 2000]
                x = _matrix(part["vector"], size)
                length = np.linalg.norm(x, axis=1)
                scale = length if queries else norm
                lift = np.zeros(len(x)) if queries else np.sqrt(np.maximum(0, 1 - (length / norm) ** 2))
                codes = hash_strings(np.column_stack([x / np.reshape(scale, (-1, 1)), lift]), directions)
                for tree in range(trees):
                    yield pd.DataFrame({"tree": tree, "code": codes[:, tree], "id": part["id"].to_numpy(), "vector": part["vector"].to_numpy()})

    return frame.select("id", "vector").mapInPandas(spread, "tree int, code long, id long, vector array<double>")


def _matcher(size: int, keep: int):
    """Scores the stored entries of a block that share a query's depth, and keeps its best."""

    def match(block: pd.DataFrame) -> pd.DataFrame:
        stored, queries = block[~block["query"]].sort_values(["code", "id"]), block[block["query"]]
        x, ids, codes = _matrix(stored["vector"], size), stored["id"].to_numpy(), stored["code"].to_numpy()
        rough = x.astype(np.float32)
        free = BITS - queries["depth"].to_numpy(np.int64)
        low = (queries["code"].to_numpy() >> free) << free
        starts, ends = np.searchsorted(codes, low), np.searchsorted(codes, low + ((np.int64(1) << free) - 1), side="right")
        found = [pd.DataFrame({"query": [], "id": [], "score": []}).astype({"query": int, "id": int})]
        for query, vector, a, b in zip(queries["id"], _matrix(queries["vector"], size), starts, ends):
            best = np.arange(a, b)
            if b - a > 2 * keep:
                # single precision picks twice as many as wanted; double precision orders them
                best = a + np.argpartition(-(rough[a:b] @ vector.astype(np.float32)), 2 * keep)[: 2 * keep]
            scores = (x[best] * vector).sum(axis=1)
            order = np.lexsort((ids[best], -scores))[:keep]
            found.append(pd.DataFrame({"query": query, "id": ids[best][order], "score": scores[order]}))
        return pd.concat(found)

    return match


def _prefix(depth: int | Column) -> Column:
    """The leading bits of a code."""
    return F.call_function("shiftright", F.col("code"), (F.lit(BITS) - depth).cast("int"))


def _depths(index: DataFrame, probes: DataFrame, least: float) -> DataFrame:
    """How deep each query's trees stay when together they first hold ``least`` entries."""
    finest = index.groupBy("tree", _prefix(LEVELS).alias("leaf")).agg(F.count("*").alias("n"))
    level = F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("depth")
    up = F.call_function("shiftright", "leaf", F.lit(LEVELS) - F.col("depth")).alias("prefix")
    sizes = finest.select("*", level).groupBy("tree", "depth", up).agg(F.sum("n").alias("n"))
    asked = probes.select("tree", "code", "id", level).select("tree", "id", "depth", _prefix(F.col("depth")).alias("prefix"))
    held = asked.join(staged(sizes, "prefix-sizes"), ["tree", "depth", "prefix"]).groupBy("id", "depth").agg(F.sum("n").alias("n"))
    return held.where(F.col("n") >= least).groupBy("id").agg(F.max("depth").alias("depth"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 16, share: float = 0.7, seed: int = 5) -> DataFrame:
    """The ``k`` nearest rows found for every query row: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector.  Trees ascend until they hold
    ``share`` times the size of the index for a query, counted over all trees
    (most entries are in several), and never fewer than ``k`` others can need.  Vectors without any clusters need a large
    share; 0.7 finds more than nine in ten of their true neighbours.
    """
    rows = vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    rows = rows.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("query")).distinct()
    rows = staged(rows.withColumn("key", F.sha2(F.to_json(F.struct("vector")), 256)), "vectors")
    # a query never needs more than k others of one vector, and itself may be among them
    first = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    members = staged(rows.withColumn("place", first).where(F.col("place") <= k + 1).select("key", "vec_id", "vector", "place"), "members")
    stored = members.where("place = 1").select(F.col("vec_id").alias("id"), "vector", "key")
    asked = staged(rows.where("query").select("key").distinct().join(stored, "key"), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, norm, n = stored.agg(F.max(F.size("vector")), F.sqrt(F.max(squares)), F.count("*")).first()
    size, norm = size or 1, norm or 1.0

    index = _entries(stored, size, norm, trees, seed, False).withColumn("query", F.lit(False))
    probes = _entries(asked, size, norm, trees, seed, True).withColumn("query", F.lit(True))
    # one tree at least then holds k + 1 different vectors, the query's own among them
    least = max(share * n, trees * (k + 1), LEAST_ENTRIES)
    probes = probes.join(staged(_depths(index, probes, least), "depths"), "id", "left").withColumn("depth", F.coalesce("depth", F.lit(0)))

    # a block is a prefix of one tree; large ones are dealt out, and queries visit every part they reach
    bits = min(LEVELS, max(0, int(np.ceil(np.log2(max(n, 1) / BLOCK_ROWS)))))
    index = index.withColumn("block", _prefix(bits))
    wider = F.greatest(F.lit(bits) - F.col("depth"), F.lit(0))
    first_block = F.call_function("shiftleft", F.call_function("shiftright", _prefix(bits), wider), wider)
    last_block = first_block + F.call_function("shiftleft", F.lit(1).cast("long"), wider) - 1
    probes = probes.withColumn("block", F.explode(F.sequence(first_block, last_block)))
    parts = lambda frame, name: frame.groupBy("tree", "block").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    blocks = staged(parts(index, "rows").join(parts(probes, "asked"), ["tree", "block"]), "blocks")
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    each = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    columns = ["tree", "block", "code", "id", "vector", "query"]
    index = index.join(blocks, ["tree", "block"]).select(*columns, F.lit(0).alias("depth"), own("rows").alias("i"), each("asked").alias("j"))
    probes = probes.join(blocks, ["tree", "block"]).select(*columns, "depth", each("rows").alias("i"), own("asked").alias("j"))
    hits = index.union(probes).groupBy("tree", "block", "i", "j").applyInPandas(_matcher(size, k + 1), "query long, id long, score double")
    hits = hits.groupBy("query", "id").agg(F.max("score").alias("score"))

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    hits = hits.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    key_of = lambda name: stored.select(F.col("id").alias(name), F.col("key").alias(f"{name}_key"))
    hits = staged(hits.join(key_of("query"), "query").join(key_of("id"), "id").select("query_key", F.col("id_key").alias("key"), "score"), "hits")
    found = hits.join(members.select("key", "vec_id"), "key").select("query_key", "vec_id", "score")
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = rows.where("query").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query_key")).join(found, "query_key").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector, among all others."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
