"""Packing: exact token round trip, legal layouts, valid bounds and few sequences."""

import os
import random
import zlib
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from paddock.llm import packing

SCHEMA = "doc_id long, text string, length string, piece string"
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokens_of_whole_texts(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "It's 12% <|endoftext|> É x\x1cy z", "A\n\nb\tc\r\nd", "é ́", "long text, " * 9000]
    texts += ["".join(rng.choices("ab 'stdÉß1.\n\t🙂", k=60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA)
    whole = Tokenizer.from_file(FILE)
    whole.encode_special_tokens = True
    got = {}
    for r in packing.token_pieces(docs, FILE, capacity=500, with_ids=True).orderBy("doc_id", "piece").collect():
        assert r.start == len(got.get(r.doc_id, b"")) // 4 == 500 * r.piece and r.ids_crc32 == zlib.crc32(r.ids)
        got[r.doc_id] = got.get(r.doc_id, b"") + bytes(r.ids)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i], np.uint32).tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1], text


def check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in by_sequence.values():
        spans.sort()
        assert spans[0][0] == 0 and sum(spans[-1]) <= capacity
        assert all(a + n == b for (a, n), (b, _) in pairwise(spans))
    return len(by_sequence)


def test_few_sequences_across_groups(spark):
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.lognormal(4, 1, 3000).astype(int) + 1, 1000)
    rows = [(None if i % 50 == 0 else i, 0, 0, int(n), i) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    got = packing.packed(pieces, capacity=1000, group_size=400).collect()
    assert sorted((r.ids_crc32, r.length) for r in got) == sorted((r[4], r[3]) for r in rows)
    assert check_layout(got, 1000) <= packing.lower_bound(lengths, 1000) + 1
    assert packing.packed(pieces.limit(0)).count() == 0


def test_bounds_never_exceed_the_best_packing():
    rng = random.Random(9)

    def fewest(items, room=()):
        if not items:
            return len(room)
        first, rest = items[0], items[1:]
        options = [fewest(rest, (*room, 12 - first))]
        options += [fewest(rest, (*room[:i], r - first, *room[i + 1 :])) for i, r in enumerate(room) if r >= first]
        return min(options)

    for _ in range(150):
        items = sorted((rng.randint(1, 12) for _ in range(rng.randint(1, 7))), reverse=True)
        best = fewest(tuple(items))
        assert packing.lower_bound(np.array(items), 12) <= best <= len(packing.best_fit(np.array(items), 12)[2])


def test_words_of_letters_have_the_ids_of_the_tokenizer():
    letters = [letter for code in (*range(0x3400), *range(0x3400, 0x20000, 41)) if not 0xD800 <= code < 0xE000 and (letter := chr(code)).isalpha()]
    words = [*letters, *(f"a{letter}b" for letter in letters), "ΟΔΟΣ", "ﬁn"]
    with open(FILE, encoding="utf-8") as file:
        learned = packing.Vocabulary(file.read())
    whole = Tokenizer.from_file(FILE)
    for word, ids in zip(words, learned.ids([[word] for word in words]), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == whole.encode(word, add_special_tokens=False).ids, word
