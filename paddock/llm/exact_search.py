"""Exact top-k search by inner product, in three phases with one uniform threshold.

Vectors hold whole numbers, so scores are exact and do not depend on the order
of summation.  Their components are cut into slices; every task holds, for each
query, one list of partial scores per slice over its own vectors.

1. Every task reports the heads of its lists with their full scores.  The k-th
   best of them is the query's cutoff: k vectors are known to reach it.
2. The cutoffs go to all tasks.  A vector that reaches a cutoff has at least an
   equal part of it in some slice, so only such entries are collected.
3. Their missing slices are added, and those whose full score reaches the
   cutoff compete for the k best places.

What travels between tasks is a few entries per query, however many vectors
there are.  Queries come in blocks of bounded size.

Defined results: vectors that are null, empty, or hold null or non-finite
components take no part; shorter vectors count as filled up with zeros; of
several vectors under one vec_id the smallest counts; equal scores go by
vec_id; an empty table gives an empty result; extra columns do not matter.
Scores that could leave the range of 64-bit integers raise an OverflowError.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.staging import scratch, staged, table

#: Queries that are sent to all tasks at once.
QUERY_BLOCK = 50_000
#: Rows and queries that one product of matrices covers.
ROWS, QUERIES = 4096, 256
FOUND = "query_id long, vec_id long, score long"


def finite(vector: Column) -> Column:
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def fixed_point(vector: Column, scale: int) -> Column:
    """Every component as floor(scale * x), a whole number in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def exact_type(largest_score: float) -> type:
    """The fastest number type that holds every sum up to ``largest_score`` exactly."""
    if largest_score >= 2.0**63:
        raise OverflowError("inner products of these vectors do not fit in 64 bits")
    return np.float32 if largest_score < 2**24 else np.float64 if largest_score < 2**53 else np.int64


def matrix(vectors: pd.Series, size: int, kind: type) -> np.ndarray:
    out = np.zeros((len(vectors), size), kind)
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries per query; equal scores go by vec_id."""
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found[found.groupby("query_id").cumcount() < k]


class Lists:
    """The partial scores that one task's vectors have with a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, slices: int):
        self.ids, self.vectors = ids, vectors
        self.slices = np.array_split(np.arange(vectors.shape[1]), slices)

    def partial_scores(self, rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, slice, list[np.ndarray]]]:
        """(vec_ids, queries, one matrix per slice) for every chunk of rows and of queries."""
        for first in range(0, len(rows), ROWS):
            part = rows.iloc[first : first + ROWS]
            x = matrix(part["vector"], self.vectors.shape[1], self.vectors.dtype)
            for start in range(0, len(self.ids), QUERIES):
                chosen = slice(start, start + QUERIES)
                yield part["vec_id"].to_numpy(), chosen, [self.vectors[chosen, s] @ x[:, s].T for s in self.slices]

    def heads(self, rows: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
        """Phase 1: the entries with the greatest partial scores, with their full scores."""
        for ids, chosen, parts in self.partial_scores(rows):
            leading = reduce(np.maximum, parts)
            top = np.argpartition(-leading, length - 1, axis=1)[:, :length] if len(ids) > length else np.tile(np.arange(len(ids)), (len(leading), 1))
            scores = sum(np.take_along_axis(p, top, axis=1).astype(np.int64) for p in parts)
            yield self._entries(np.repeat(self.ids[chosen], top.shape[1]), ids[top].ravel(), scores.ravel())

    def reaching(self, rows: pd.DataFrame, scores: np.ndarray, last_ids: np.ndarray) -> Iterator[pd.DataFrame]:
        """Phases 2 and 3: the entries that reach their query's cutoff (score, vec_id)."""
        share = ((scores + len(self.slices) - 1) // len(self.slices)).astype(self.vectors.dtype)
        for ids, chosen, parts in self.partial_scores(rows):
            query, row = np.nonzero(reduce(np.maximum, parts) >= share[chosen, None])
            total = sum(p[query, row].astype(np.int64) for p in parts)
            least, last = scores[chosen][query], last_ids[chosen][query]
            good = (total > least) | ((total == least) & (ids[row] <= last))
            yield self._entries(self.ids[chosen][query[good]], ids[row[good]], total[good])

    @staticmethod
    def _entries(query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pd.DataFrame:
        others = query != ids
        return pd.DataFrame({"query_id": query[others], "vec_id": ids[others], "score": scores[others]})


def _scan(vectors: DataFrame, k: int, entries) -> DataFrame:
    """The ``k`` best per query and task of what ``entries(batch)`` yields."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, waiting = [], 0
        for batch in batches:
            for found in entries(batch):
                held.append(found)
                waiting += len(found)
                if waiting > 2_000_000:
                    held, waiting = [best(pd.concat(held), k)], 0
        if held:
            yield best(pd.concat(held), k)

    return vectors.mapInPandas(scan, FOUND)


def _cutoffs(heads: DataFrame, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Score and vec_id of the k-th best entry of every query; with fewer entries, every vector passes."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = heads.withColumn("place", F.row_number().over(order)).where(F.col("place") == k).toPandas()
    scores, last = np.full(len(queries), np.iinfo(np.int64).min), np.full(len(queries), np.iinfo(np.int64).max)
    at = pd.Series(np.arange(len(queries)), queries).loc[found["query_id"]].to_numpy()
    scores[at], last[at] = found["score"], found["vec_id"]
    return scores, last


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, slices: int = 2) -> DataFrame:
    """The ``k`` highest scores of every query row among all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, an array of whole numbers.
    """
    spark = vectors.sparkSession
    rows = vectors.where(finite(F.col("vector")) & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    with scratch(spark):
        rows = staged(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "search-vectors")
        asked = rows.where(is_query)
        # no sum of products of two vectors, nor a part of it, exceeds the largest squared length
        squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
        size, most = rows.agg(F.max(F.size("vector")), F.max(squared)).first()
        blocks = -(-asked.count() // QUERY_BLOCK)
        answers = [_answers(rows, asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b), size, most, k, slices) for b in range(blocks)]
    if not answers:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.union, answers).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(rows: DataFrame, asked: DataFrame, size: int, most: float, k: int, slices: int) -> DataFrame:
    """Candidates for the answers of one block of queries, a few more than ``k`` each."""
    context = rows.sparkSession.sparkContext
    queries = asked.toPandas()
    kind = exact_type(most)
    lists = context.broadcast(Lists(queries["vec_id"].to_numpy(), matrix(queries["vector"], size, kind), slices))
    # together the heads hold twice as many entries as a cutoff needs, and the query's own
    length = -(-2 * k // max(1, rows.rdd.getNumPartitions())) + 1
    heads = _scan(rows, length, lambda batch: lists.value.heads(batch, length))
    cutoffs = context.broadcast(_cutoffs(heads, lists.value.ids, k))
    return staged(_scan(rows, k, lambda batch: lists.value.reaching(batch, *cutoffs.value)), "search-answers", keep=True)


def embedding_top_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest scores of every twentieth embedding among all others, in steps of 1/64."""
    vectors = table(spark, source_dir, "embeddings").where(finite(F.col("embedding")))
    return top_k(vectors.select("vec_id", fixed_point(F.col("embedding"), 64).alias("vector")), F.col("vec_id") % 20 == 0)
