"""Merkle manifest against a plain level-by-level tree."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, place string"


def h(data: str) -> str:
    return hashlib.sha256(data.encode()).hexdigest()


def plain_leaf(row):
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """The root over these nodes and, for each, its siblings level by level."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, node in enumerate(at):
            first = node // 16 * 16
            paths[i] += "".join(nodes[first : first + 16][: node - first] + nodes[first : first + 16][node - first + 1 :])
        at = [node // 16 for node in at]
        nodes = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_proofs(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, plain_leaf(r), r[0]) for r in rows if r[1] == source))
        trees.append((own, *climb([leaf for _, _, leaf, _ in own])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return sorted(
        ((doc_id, leaf, subroot, root, h(path + top)) for (own, subroot, paths), top in zip(trees, tops) for (_, _, leaf, doc_id), path in zip(own, paths)),
        key=str,
    )


def test_layout_gives_every_node_its_own_address():
    for height in range(1, 5):
        places = np.concatenate([merkle.address(height, depth, np.arange(16**depth)) for depth in range(height)])
        assert sorted(places) == list(range(merkle.nodes_of(height))) and places[0] == 0


@pytest.mark.parametrize("span", [16, 256, 4096])
def test_equals_plain_trees_and_finds_changes(spark, span):
    sizes = {"a": 1, "b": 17, "é": 300, None: 2, "": 16, **{f"s{i}": 1 for i in range(20)}}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 1009, source, None if n % 5 else "xx", n, None if n % 11 == 0 else f"Text {n} ü" * (n % 3), "", ""))
    rows += rows[:5] + [(None, "b", None, None, "A", "", ""), (None, None, None, None, None, "", "")]
    rows.append((3, "long", "en", 1, "word " * 200_000, "", ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = merkle.build(docs, span)
    received = docs.withColumn("text", F.when(F.col("n_chars") % 3 == 0, F.lower("text")).otherwise(F.col("text"))).where("n_chars IS NULL OR n_chars <> 100")
    found = merkle.verified(manifest, received).collect()
    assert sorted((tuple(r[:5]) for r in found), key=str) == plain_proofs(rows)
    same = {plain_leaf(r) for r in rows if r[3] != 100 and not (r[3] and r[3] % 3 == 0 and r[4] and r[4] != r[4].lower())}
    for r in found:
        assert r.verified == (r.leaf in same) == (r.folded_root == r.root)
    assert sum(r.folded_root is None for r in found) == 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.verified(merkle.build(docs), docs).count() == 0
