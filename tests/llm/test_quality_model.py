"""The additive quality model: held-out accuracy, interactions, and odd rows."""

import random

import numpy as np

from paddock.llm import quality_model

SCHEMA = "doc_id long, text string, score string, label string"


def texts(n, seed):
    """Made-up prose, and junk of three kinds."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeioustrnlm", k=rng.randint(2, 9)))
    for i in range(n):
        words = [word() for _ in range(rng.randint(15, 90))]
        kind = rng.randrange(6)
        junk = {0: " ".join(words).upper() + "!!", 1: "# ".join(words), 2: " ".join(w for w in words[:9] for _ in range(8))}
        yield seed * 10_000 + i, junk.get(kind, " ".join(words)), int(kind > 2)


def test_held_out_accuracy_and_odd_rows(spark):
    train, test = list(texts(500, 1)), list(texts(300, 2))
    docs = spark.createDataFrame([(i, t, "", "") for i, t, _ in train + test], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(train[0][0], 1), (None, 1), (7, None)], "doc_id long, label int")
    model = quality_model.fit(docs, labels)
    truth = {i: y for i, _, y in test}
    got = docs.where("doc_id >= 20000").select("doc_id", quality_model.scored(model, docs["text"]).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == truth[r.doc_id] for r in got]) > 0.95
    odd = spark.createDataFrame([(1, None, "", ""), (1, "", "", ""), (None, "x" * 10**6, None, "")], SCHEMA)
    scores = [r.s for r in odd.select(quality_model.scored(model, odd["text"]).alias("s")).collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    assert quality_model.fit(docs, labels.limit(0)) is None


def test_rows_that_share_a_doc_id_count_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_model, "boost", lambda x, y: seen.append((len(x), y.tolist())))
    rows = [(1, f"copy {i % 7}", "", "") for i in range(500)] + [(2, "two", "", ""), (3, None, "", "")]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, label int")
    quality_model.fit(spark.createDataFrame(rows, SCHEMA), labels)
    assert seen == [(3, [1.0, 0.0, 0.0])]


def test_pairs_learn_what_single_features_cannot():
    rng = np.random.default_rng(5)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.boost(x[:3000], y[:3000], pairs=1)
    assert model.pairs == [(0, 1)]
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
