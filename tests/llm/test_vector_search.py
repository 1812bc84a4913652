"""Nearest neighbours: exact where all candidates fit, high recall where they do not."""

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import vector_search

SCHEMA = "vec_id long, vector array<float>, score string, key string"


def brute_force(vectors, queries, k):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        scores = (x * np.array(vectors[q], np.float64)).sum(axis=1)
        out[q] = [int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
    return out


def test_copies_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    # coarse components make exact ties
    good = {i: rng.integers(-2, 3, 4).tolist() for i in range(150)} | {i: [1.0, 2.0, 0.0, 1.0] for i in range(200, 260)}
    good = {i: v for i, v in good.items() if any(v)}
    bad = [(900, None), (901, [0.0] * 4), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (905, []), (None, [1.0] * 4)]
    rows = [*good.items(), *list(good.items())[:5], *bad]
    vectors = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "", "") for i, v in rows], SCHEMA)
    got = {}
    for r in vector_search.nearest(vectors, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(got[r.query_id]) and r.score == np.dot(good[r.query_id], good[r.vec_id])
    assert got == brute_force(good, [i for i in good if i % 10 == 0], 7)
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_recall_with_few_candidates(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 300)
    monkeypatch.setattr(vector_search, "LEAST_ENTRIES", 0)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    x = (centres[rng.integers(0, 60, 4000)] + 0.3 * rng.standard_normal((4000, 16))) * rng.uniform(0.5, 2, (4000, 1))
    vectors = {i: v.astype(np.float32).tolist() for i, v in enumerate(x)}
    table = spark.createDataFrame([(i, v, "", "") for i, v in vectors.items()], SCHEMA)
    got = vector_search.nearest(table, F.col("vec_id") % 50 == 0, k=10, share=0.5).collect()
    truth = brute_force(vectors, range(0, 4000, 50), 10)
    assert len(got) == 800
    assert np.mean([r.vec_id in truth[r.query_id] for r in got]) >= 0.9


def test_few_different_vectors_give_full_answers(spark, monkeypatch):
    rng = np.random.default_rng(3)
    unit = lambda n: (lambda x: x / np.linalg.norm(x, axis=1, keepdims=True))(rng.standard_normal((n, 8)))
    for least, n in ((vector_search.LEAST_ENTRIES, 15), (0, 60)):
        monkeypatch.setattr(vector_search, "LEAST_ENTRIES", least)
        table = spark.createDataFrame([(i, v.tolist(), "", "") for i, v in enumerate(unit(n))], SCHEMA)
        found = vector_search.nearest(table, F.col("vec_id") < 5).groupBy("query_id").count().collect()
        assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(5), min(20, n - 1))
