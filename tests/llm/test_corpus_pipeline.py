"""The pipeline keeps clean documents, drops the rest, and packs what stays."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices(["the", "ing", "er", "on", "and", "sh"], k=rng.randint(1, 3)))
    clean = lambda: " ".join(word() for _ in range(90))
    # Made-up rows: clean texts, one copied text, one of digits only, junk, and nulls.
    rows = [(i, clean(), "en", "web", 0) for i in range(40)]
    rows += [(100 + i, rows[3][1], "en", "web", 0) for i in range(5)]
    rows += [(200, " ".join(str(i) for i in range(99)), None, "web", 0), (201, "$# " * 80, "en", "web", 0), (202, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(range(40))


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    empty.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
