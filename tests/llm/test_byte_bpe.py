"""Byte-level BPE against the tiktoken library, and its exact round trip."""

import os
import random

import numpy as np
import tiktoken

from paddock.llm import byte_bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_match_the_library(spark):
    rng = random.Random(12)
    texts = [None, "", " ", "aaaaaaaaaaaaaaa", "\n\n \t x\x1c\x85\xa0 y", "<|endoftext|> it's WE'LL", "🙂👨‍👩‍👧 é ́", "word " * 60_000, "0123456789" * 50]
    texts += ["".join(rng.choices("abcdehinorst", k=rng.randint(1, 40))) for _ in range(800)]
    texts += ["".join(rng.choices("ab 'steÉß1.\n\t🙂жを", k=80)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(FILE), special_tokens={})
    got = byte_bpe.encoded(docs, FILE).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, np.uint32).tolist() == library.encode_ordinary(text), text[:90]
        assert r.decoded.decode() == text
    assert byte_bpe.encoded(docs.limit(0), FILE).count() == 0


def test_a_new_pair_of_lower_rank_merges_first():
    """An odd table of ranks where merging one pair makes a pair that comes before it."""
    ranks = {bytes([b]): b for b in range(256)} | {b"cd": 256, b"abcd": 257, b"ab": 258, b"bab": 259, b"abab": 260}
    library = tiktoken.Encoding("odd", pat_str=r".+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    words = ["".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(400)]
    assert byte_bpe.MergeReplay(ranks).encode([w.encode() for w in words]) == [library.encode_ordinary(w) for w in words]
