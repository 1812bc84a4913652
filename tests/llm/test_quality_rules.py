"""Quality rules against a plain-Python count, and thresholds that follow the group."""

import random
import re
from collections import Counter

from paddock.llm import quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    """The same measures, counted word by word."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "\x0b a b \x85 |", "a " * 9, "é€𝄞 " * 30, "x#y\r\nx#y\r\n", "w " * 30_000]
    for _ in range(120):
        size, variety = rng.randint(0, 80), rng.choice([2, 5, 400])
        texts.append("".join(f"w{rng.randrange(variety)}{rng.choice([' ', '  ', chr(10), chr(9), '| '])}" for _ in range(size)))
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else "web", "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], SCHEMA)
    got = quality_rules.judged(docs, docs.columns).select("row.doc_id", *quality_rules.MEASURES, "base_failed", "kept").collect()
    assert len(got) == len(rows) + 3
    for r in got:
        assert tuple(r)[1:7] == counted(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_thresholds_follow_each_group(spark):
    # Made-up prices and prose: symbols are usual in one source and odd in the other.
    rng = random.Random(1)
    prose = lambda: " ".join(f"w{rng.randrange(900)}" for _ in range(60))
    prices = lambda: " ".join(f"$w{rng.randrange(900)}" for _ in range(60))
    rows = [(i, prose(), "en", "web", "", 0) for i in range(60)] + [(100 + i, prices(), "en", "shop", "", 0) for i in range(60)]
    rows += [(500, prices(), "en", "web", "", 0), (501, prices(), "en", "shop", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.kept for r in quality_rules.judged(docs, ["doc_id"], least_rows=50).select("row.doc_id", "kept").collect()}
    assert got.pop(500) is False
    assert all(got.values())


def test_repetition_far_above_the_usual_is_rejected(spark):
    # Made-up prose; one document says a passage of twelve words twice, 24 of its 100 words.
    rng = random.Random(2)
    prose = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    passage = prose(12)
    rows = [(i, prose(100), "en", "web", "", 0) for i in range(320)] + [(900, " ".join([passage, prose(40), passage, prose(36)]), "en", "web", "", 0)]
    got = {r.doc_id: r for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).select("row.doc_id", "n_repeat_words", "base_failed", "kept").collect()}
    odd = got.pop(900)
    assert (odd.n_repeat_words, odd.base_failed, odd.kept) == (24, False, False)
    assert all(r.kept for r in got.values())


def test_rare_languages_keep_their_long_words(spark):
    # Made-up texts: a common language of short words, and a rare one that writes few spaces.
    rng = random.Random(3)
    prose = lambda letters, low, high: " ".join("".join(rng.choices(letters, k=rng.randint(low, high))) for _ in range(50))
    rows = [(i, prose("aeinrst", 2, 8), "en", "web", "", 0) for i in range(600)]
    rows += [(1000 + i, prose("กขคงจ", 8, 30), "th", f"src{i % 3}", "", 0) for i in range(30)]
    rows += [(2000, prose("กขคงจ", 8, 30).replace(" ", " ###### "), "th", "src0", "", 0)]
    rows += [(2001, prose("aeinrst", 30, 40), "en", "web", "", 0)]
    got = {r.doc_id: r.kept for r in quality_rules.judged(spark.createDataFrame(rows, SCHEMA), ["doc_id"]).select("row.doc_id", "kept").collect()}
    assert not got.pop(2000) and not got.pop(2001)
    assert all(got.values())


def test_kept_documents_keep_their_columns_and_empty_tables_pass(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(40)), "en", None, "mine", 7), (2, "short", "en", None, "", 0)], SCHEMA)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [tuple(r) for r in kept.collect()] == [tuple(docs.first())]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
