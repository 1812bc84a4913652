"""The conversation trie against plain dictionaries of prefixes.  All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from paddock.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node string"


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children.get(path, [])
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + (len(members[path]) - 1) * words
    out = []
    for path, ids in members.items():
        ends = ",".join(map(str, sorted(c for c in ids if len(conversations[c]) == len(path))))
        parent = min(members[path[:-1]]) if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(ids), len(path), parent, len(ids), len(children.get(path, [])), leaves[path], saved[path], digest))
    return sorted(out)


def table(spark, conversations):
    rows = [(c, n if n else None, role, text, "", "") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def found(spark, conversations, **options):
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = prefix_trie.trie(prefix_trie.numbered_turns(table(spark, conversations)), everyone, **options).collect()
    return sorted(tuple(r) for r in rows)


@pytest.mark.parametrize("limit", [1, 40, 50_000])
def test_equals_plain_dictionaries(spark, limit):
    rng = random.Random(limit)
    say = lambda: (rng.choice(["user", "assistant"]), rng.choice(["hello there", "", "a\tb  c", "Ünï code x", "yes"]))
    talks = {c: [say() for _ in range(rng.choice([0, 1, 2, 3, 5, 9]))] for c in rng.sample(range(2000), 120)}
    talks |= {3000 + i: talks[min(talks)] + [("user", "same")] * 4 for i in range(50)}  # copies
    talks[12] = [("user", f"turn {i}") for i in range(150)]  # one long conversation
    talks[13] = talks[12][:90] + [("user", "x")]
    assert found(spark, talks, limit=limit) == plain_trie(talks)


def test_odd_rows(spark):
    rows = [(1, 1, None, None, "", ""), (1, 1, "", "", "", ""), (2, 5, "", None, "", ""), (2, None, None, "", "", ""), (None, 1, "a", "b", "", ""), (3, 0, "u", "w " * 300_000, "", "")]
    got = prefix_trie.trie(prefix_trie.numbered_turns(spark.createDataFrame(rows, SCHEMA))).collect()
    expected = {1: [("", "")] * 2, 2: [("", "")] * 2, 3: [("u", "w " * 300_000)]}
    assert sorted(tuple(r) for r in got) == plain_trie(expected)
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.trie(prefix_trie.numbered_turns(empty)).count() == 0
