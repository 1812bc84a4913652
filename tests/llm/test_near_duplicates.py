"""Near-duplicate components against all pairs compared one by one."""

import random
import re

import numpy as np
import pandas as pd

from paddock.llm import near_duplicates
from paddock.llm.components import components

SCHEMA = "doc_id long, text string, node string, n string"


def shingles(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, size):
    sets = [(i, shingles(t, size)) for i, t in rows]
    root = {i: i for i, _ in rows}
    find = lambda x: x if root[x] == x else find(root[x])
    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i), find(i) == i) for i, s in sets}


def test_components_match_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: f"W{rng.randrange(5000)}"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a b"), (5, "A b"), (6, "a b c d"), (7, "ß É"), (8, "ß é"), (9, "long " * 40_000)]
    for family in range(25):
        base = [word() for _ in range(rng.randint(12, 160))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            rows.append((100 + len(rows), rng.choice([" ", "\t", " \n"]).join(copy)))
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    got = near_duplicates.linked(docs, words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(rows, 4)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(5, text, "", ""), (3, text, "", ""), (3, text, "", ""), (None, text, "", ""), (9, "other words entirely", None, ""), (8, None, "", "")]
    # made-up rows that share a doc_id: a text of its own stays, a near copy goes
    rows += [(5, "the second text of this number", "", ""), (3, text + " more", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "5", "8", "9", "None"]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(3)
    a, b = np.unique(rng.integers(0, 2**63, 4000, dtype=np.uint64)), np.unique(rng.integers(0, 2**63, 900, dtype=np.uint64))
    together = near_duplicates.registers(np.union1d(a, b))
    assert (together == np.maximum(near_duplicates.registers(a), near_duplicates.registers(b))).all()
    table = pd.DataFrame({"n_a": [500, 500], "n_b": [500, 500], "above": [11, 50], "below": [13, 45], "equal": [101, 30]})
    assert near_duplicates.likely(table, 0.8).tolist() == [True, False]


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (103, 101), (7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 103: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
