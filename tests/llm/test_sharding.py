"""Shards of equal size whose mixtures match, from small rows with one dominant source."""

import random
from collections import Counter

import pytest

from paddock.llm import sharding

SCHEMA = "doc_id long, text string, source string, shard string, place string"


@pytest.mark.parametrize("range_rows", [20_000, 60])
def test_every_shard_matches_the_mixture(spark, monkeypatch, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    rng = random.Random(6)
    sources = rng.choices(["a", "b", "c", None], weights=[70, 20, 8, 2], k=1003)
    rows = [(i, None if i % 90 == 0 else f"text {i % 300}", s, "clash", None) for i, s in enumerate(sources)]
    rows += [(5, "again", "a", "clash", None)] * 40
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.interleaved(docs, docs.columns).select("row.doc_id", "row.source", "shard", "slot").collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    shards = {k: [r for r in got if r.shard == k] for k in range(8)}
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    total = Counter(r[2] for r in rows)
    for part in shards.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
        mixture = Counter(r.source for r in part)
        assert all(abs(mixture[s] - n / 8) <= len(total) for s, n in total.items())


def test_small_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, "", ""), (2, "x", "a", "", "")], SCHEMA)
    assert {(r.shard, r.slot) for r in sharding.interleaved(docs, ["doc_id"]).collect()} == {(0, 0), (4, 0)}
    assert sharding.interleaved(docs.limit(0), ["doc_id"]).count() == 0
