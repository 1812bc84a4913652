"""Byte-level BPE: encoding by replaying all merges over a vocabulary of words, and decoding.

The distinct words of a batch of documents are laid out as one sequence of byte
tokens.  An inverted index leads from every pair of neighbouring tokens to its
positions.  Merges are applied in rank order, each to all its positions at once,
and only the pairs beside a merged position are indexed anew.  Documents then
take the ids of their words from this vocabulary.

Defined results: a null text counts as empty and has no tokens; repeated rows
get equal answers; an empty table gives an empty result; extra columns do not
matter.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import table

#: How the vocabulary's rank files expect a text to be split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 800_000
DOCUMENTS = 500


def read_ranks(file: str) -> dict[bytes, int]:
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Token ids of words under a table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.bytes = [ranks[bytes([b])] for b in range(256)]
        self.joined: dict[tuple[int, int], int] = {}

    def merged(self, pair: tuple[int, int]) -> int:
        """The id a pair merges into, or -1."""
        found = self.joined.get(pair)
        if found is None:
            if len(self.joined) > 1_000_000:
                self.joined.clear()
            found = self.joined[pair] = self.ranks.get(self.tokens[pair[0]] + self.tokens[pair[1]], -1)
        return found

    def encode(self, words: list[bytes]) -> list[list[int]]:
        whole = {i: [self.ranks[w]] for i, w in enumerate(words) if w in self.ranks}
        ids, after, before, owner, starts = [], [], [], [], {}
        for i, word in enumerate(words):
            if i not in whole and word:
                first = starts[i] = len(ids)
                ids += [self.bytes[b] for b in word]
                after += range(first + 1, len(ids) + 1)
                before += range(first - 1, len(ids) - 1)
                owner += [i] * len(word)
                after[-1] = before[first] = -1
        places: dict[tuple[int, int], list[int]] = {}
        for at, then in enumerate(after):
            if then >= 0:
                places.setdefault((ids[at], ids[then]), []).append(at)
        queue = [(rank, pair) for pair in places if (rank := self.merged(pair)) >= 0]
        heapify(queue)

        def index(at: int, pair: tuple[int, int]) -> bool:
            """Note a new pair; true if it must merge before the current one."""
            rank = self.merged(pair)
            if rank < 0:
                return False
            if pair in places:
                places[pair].append(at)
            else:
                places[pair] = [at]
                heappush(queue, (rank, pair))
            return rank < current

        while queue:
            current, (left, right) = heappop(queue)
            waiting, urgent = [], -1
            for at in sorted(places.pop((left, right))):
                then = after[at]
                if ids[at] != left or then < 0 or ids[then] != right:
                    continue  # an earlier merge took one of the two
                if owner[at] == urgent:
                    waiting.append(at)
                    continue
                ids[at], ids[then] = current, -1
                beyond = after[at] = after[then]
                if beyond >= 0:
                    before[beyond] = at
                    if index(at, (current, ids[beyond])):
                        urgent = owner[at]
                if before[at] >= 0 and index(before[at], (ids[before[at]], current)):
                    urgent = owner[at]
            if waiting:
                places.setdefault((left, right), []).extend(waiting)
                heappush(queue, (current, (left, right)))

        out = []
        for i in range(len(words)):
            own, at = whole.get(i, []), starts.get(i, -1)
            while at >= 0:
                own.append(ids[at])
                at = after[at]
            out.append(own)
        return out

    def decode(self, ids: array) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


#: What this Python worker has learned, by the digest of the ranks.
_learned: dict[str, tuple[MergeReplay, dict[str, bytes]]] = {}


def learned(digest: str, ranks: Broadcast) -> tuple[MergeReplay, dict[str, bytes]]:
    """The worker's merge tables and the ids of words it met, kept from task to task."""
    if digest not in _learned:
        _learned.clear()
        _learned[digest] = MergeReplay(ranks.value), {}
    return _learned[digest]


def encoded(docs: DataFrame, ranks_file: str, digests_only: bool = False) -> DataFrame:
    """Doc_id, n_tokens and ids (little-endian, 32 bits each) with the decoded text, or SHA-256 digests of both."""
    with open(ranks_file, "rb") as file:
        digest = hashlib.sha256(file.read()).hexdigest()
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_file))
    shown = (lambda data: hashlib.sha256(data).hexdigest()) if digests_only else bytes

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import regex

        split = regex.compile(PATTERN).findall
        replay, known = learned(digest, ranks)
        for batch in batches:
            for first in range(0, len(batch), DOCUMENTS):
                part, rows = batch.iloc[first : first + DOCUMENTS], []
                words = [split(text or "") for text in part["text"]]
                if len(known) > CACHED_WORDS:
                    known.clear()
                new = list(set().union(*words) - known.keys())
                for word, ids in zip(new, replay.encode([w.encode() for w in new])):
                    known[word] = array("I", ids).tobytes()
                for doc_id, text in zip(part["doc_id"], words):
                    data = b"".join(map(known.__getitem__, text))
                    rows.append((doc_id, len(data) // 4, shown(data), shown(replay.decode(array("I", data)))))
                yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids", "decoded"]).astype({"doc_id": "Int64"})

    kind = "string" if digests_only else "binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, f"doc_id long, n_tokens long, ids {kind}, decoded {kind}")


def document_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encoded(table(spark, source_dir, "documents"), file, digests_only=True).withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
