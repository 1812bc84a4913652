"""Language identification: held-out accuracy on made-up languages, and odd texts."""

import random

import numpy as np

from paddock.llm import language_id

SCHEMA = "doc_id long, text string, lang string, score string"
# Syllables of five invented languages.
SYLLABLES = {
    "aa": ["ka", "ro", "mi", "tak", "oru"],
    "bb": ["sch", "ung", "ver", "keit", "ein"],
    "cc": ["eau", "oi", "tre", "que", "ment"],
    "dd": ["ción", "os", "ar", "ez", "ido"],
    "ee": ["при", "ост", "ени", "ка", "ть"],
}


def sentences(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(6, 40))]
        yield seed * 10_000 + i, " ".join(words), lang, "clash"


def test_held_out_accuracy(spark):
    model = language_id.fit(spark.createDataFrame(list(sentences(400, 1)), SCHEMA), max_rows=200)
    docs = spark.createDataFrame(list(sentences(300, 2)), SCHEMA)
    got = docs.select("lang", language_id.predicted(model, docs["text"]).alias("found")).collect()
    assert np.mean([r.lang == r.found.lang_pred for r in got]) > 0.98
    assert all(0 <= r.found.score <= 1 for r in got)


def test_texts_without_letters_or_labels(spark):
    rows = [(1, None, "aa", ""), (2, "", None, ""), (3, "12 -- 7!", "bb", ""), (4, "é", None, ""), (None, "karo " * 90_000, None, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language_id.fit(spark.createDataFrame(list(sentences(60, 3)), SCHEMA))
    got = [r.found.lang_pred for r in docs.select(language_id.predicted(model, docs["text"]).alias("found")).collect()]
    assert got[:3] == ["und"] * 3 and got[3] != "und" and got[4] == "aa"
    assert language_id.fit(docs.limit(0)) is None
    unlabelled = docs.select(language_id.predicted(None, docs["text"]).alias("found")).collect()
    assert {r.found.lang_pred for r in unlabelled} == {"und"}
    assert language_id.keep_identified(spark.createDataFrame(list(sentences(50, 4)) + rows, SCHEMA)).count() == 52


def test_filter_rejects_other_languages_and_needs_no_labels(spark):
    # Made up: letters in an order and a script that none of the labelled languages has.
    rng = random.Random(6)
    strange = ["".join(rng.choices("ωψχφυτσρπξν ", k=200)), "".join(rng.choices("zqxwjvfyhg ", k=200))]
    clean = list(sentences(300, 5))
    docs = spark.createDataFrame(clean + [(i, t, None, "") for i, t in enumerate(strange)], SCHEMA)
    kept = {r.doc_id for r in language_id.keep_identified(docs).collect()}
    assert not kept & {0, 1}
    assert len(kept) >= 0.98 * len(clean)
    unlabelled = spark.createDataFrame([(i, t, None, "") for i, t, *_ in clean[:20]] + [(0, "12 -- 7!", None, ""), (1, None, None, "")], SCHEMA)
    assert {r.doc_id for r in language_id.keep_identified(unlabelled).collect()} == {i for i, *_ in clean[:20]}


def test_codewords_lie_apart():
    for n in (1, 2, 3, 4, 6, 9, 40):
        codes = language_id.codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart, default=1) >= max(1, codes.shape[1] // 4)
