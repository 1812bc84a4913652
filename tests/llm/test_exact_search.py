"""Exact top-k search against plain Python sums, with ties, copies and odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import exact_search

SCHEMA = "vec_id long, vector array<double>, score string, rank string"


def brute_force(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, place + 1, i, -s) for place, (s, i) in enumerate(scores[:k])]
    return out


def answers(spark, vectors, more=(), **options):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "", "") for i, v in [*vectors.items(), *more]]
    found = exact_search.top_k(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0, **options)
    return [tuple(r) for r in found.orderBy("query_id", "rank").collect()]


@pytest.mark.parametrize("slices", [1, 2, 3])
def test_equals_all_sums_with_ties_and_copies(spark, monkeypatch, slices):
    monkeypatch.setattr(exact_search, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 7).tolist() for i in range(400)} | {i: [1, 2, 0, -1, 3, 0, 1] for i in range(400, 700)}
    odd = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan")] * 7), (904, [float("inf")] * 7), (None, [1.0] * 7), *list(vectors.items())[:9]]
    assert answers(spark, vectors, odd, k=6, slices=slices) == brute_force(vectors, range(0, 700, 10), 6)


def test_few_rows_large_numbers_and_short_vectors(spark):
    vectors = {0: [2_000_000_001, 2], 10: [2_000_000_000], 11: [-2_000_000_000, 5], 12: [0, 0]}
    padded = {i: [*v, 0][:2] for i, v in vectors.items()}
    assert answers(spark, vectors, k=20) == brute_force(padded, [0, 10], 20)
    with pytest.raises(OverflowError):
        answers(spark, {0: [1e10], 1: [1e10]})


def test_nothing_to_search(spark):
    assert answers(spark, {1: [1, 2], 2: [3, 4]}) == []
    assert exact_search.top_k(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_components_become_whole_steps(spark):
    row = spark.createDataFrame([([0.5, -0.001, 0.0],)], "v array<float>").select(exact_search.fixed_point(F.col("v"), 64)).first()
    assert row[0] == [32.0, -1.0, 0.0]
