"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are cut only where they are longer than a sequence.  The pieces are
dealt into groups of bounded size, each packed by best-fit decreasing.  Lower
bounds from dual-feasible functions certify the groups that could not use fewer
sequences.  The others have a gap: they give their loosest sequences back, the
returned pieces of all such groups are dealt anew, and packing is repeated.

Defined results: a null text counts as empty, a single end token; repeated rows
are packed once each; rows without a doc_id are packed like others; an empty
table gives an empty result; extra columns do not matter.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import staged, table

CAPACITY = 4096
END_TOKEN = 1
CACHED_WORDS = 800_000
#: A token that stands between words tokenised in one go; no ordinary text gives its id.
BETWEEN = "<|endoftext|>"
#: Byte-level vocabularies write every byte as a letter: printable ones as themselves, the others from U+0100 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
GROUP = 50_000
PIECES = "piece int, start long, length long, ids_crc32 long"


class Vocabulary:
    """Ids of the words met so far."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.plain = Tokenizer.from_str(definition), Tokenizer.from_str(definition)
        self.plain.encode_special_tokens = True
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, bytes | bytearray] = defaultdict(bytearray, {"": b""})
        self.stems = {"": b""}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of every text, given as its words.

        Looking up a new word leaves an empty buffer, which is filled before the
        texts are put together.
        """
        if len(self.words) > CACHED_WORDS:
            self.forget()
        words, stems, known = self.words, self.stems, len(self.words)
        found = [list(map(words.__getitem__, text)) for text in texts]
        new = list(islice(reversed(words), len(words) - known))
        parts = [stem(word) for word in new]
        stems.update(word_ids(list({part for pair in parts for part in pair if part not in stems}), self.tokenizer, self.plain))
        for word, (letters, punctuation) in zip(new, parts):
            ids = stems[letters] + stems[punctuation]
            words[word] += ids
            words[word] = ids
        return list(map(b"".join, found))


@lru_cache(1)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a Python worker, kept from task to task."""
    return Vocabulary(definition)


def word_ids(words: list[str], tokenizer, plain) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids.  ``tokenizer`` knows special tokens; ``plain`` reads them as ordinary text.

    Words of letters only are never split before the merges, so they go straight to these.
    """
    def merged(form: str) -> bytes:
        return array("I", [token.id for token in tokenizer.model.tokenize(form)]).tobytes()

    rest, accented = [], []
    for word in words:
        if not word.isalpha():
            rest.append(word)
        elif word.isascii():
            yield word, merged(word.lower())
        else:
            accented.append(word)
    normal = tokenizer.normalizer.normalize_str(" ".join(accented)).split(" ") if accented else []
    for word, form in zip(accented, normal, strict=True):
        if form.isalpha():
            yield word, merged(form.encode().decode("latin-1").translate(BYTE_LETTERS))
        else:
            rest.append(word)
    simple = [word for word in rest if "<|" not in word]
    for word in set(rest).difference(simple):
        yield word, array("I", plain.encode(word, add_special_tokens=False).ids).tobytes()
    for first in range(0, len(simple), 1000):
        part = simple[first : first + 1000]
        ids = np.array(tokenizer.encode_batch_fast([BETWEEN.join(part) + BETWEEN], add_special_tokens=False)[0].ids, "<u4")
        ends, data = np.flatnonzero(ids == tokenizer.token_to_id(BETWEEN)).tolist(), ids.tobytes()
        for word, start, end in zip(part, [-1, *ends], ends, strict=False):
            yield word, data[4 * start + 4 : 4 * end]


def stem(word: str) -> tuple[str, str]:
    """Splits final punctuation from a word of letters, and lower-cases plain ones.

    The tokenizer does the same, so both parts together have the word's ids.
    """
    letters = word.rstrip(".,!|?;:")
    if not letters.isalpha():
        return word, ""
    return letters.lower() if letters.isascii() else letters, word[len(letters) :]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and on request the ids (little-endian, 32 bits each).

    Words are tokenised once per worker and looked up from then on; this is exact
    because the tokenizer drops white space and never merges across it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = array("I", [END_TOKEN]).tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learned = vocabulary(definition.value)
        for batch in batches:
            for first in range(0, len(batch), 200):
                part, rows = batch.iloc[first : first + 200], []
                words = [(text or "").replace("\n", " ").split(" ") for text in part["text"]]
                for doc_id, ids in zip(part["doc_id"], learned.ids(words)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), own)[: 5 + with_ids])
                frame = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids])
                yield frame.astype({"doc_id": "Int64"})

    schema = f"doc_id long, {PIECES}" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """No packing of these lengths needs fewer sequences than this.

    The largest of three families of dual-feasible functions: plain fill; long
    pieces rounded up while short ones count nothing; and lengths rounded to
    parts of k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    filled = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(counts)])
    short = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - short + 1]
    between = filled[capacity - short + 1] - filled[short]
    best = int((whole + -(-between // capacity)).max())
    sizes = np.arange(capacity + 1)
    for k in range(1, 33):
        parts, exact = (k + 1) * sizes // capacity, (k + 1) * sizes % capacity == 0
        rounded = np.where(exact, sizes * k, parts * capacity)
        best = max(best, int(-(-(counts * rounded).sum() // (k * capacity))))
    return best


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the room left per sequence; ``lengths`` must be descending."""
    open_by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some sequence has room r
    left: list[int] = []
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        left[chosen] = room - length
        if room > length:
            open_by_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return sequence, offset, np.array(left, np.int64)


def pack_group(pieces: pd.DataFrame, capacity: int, last: bool) -> pd.DataFrame:
    """Pack one group; unless certified or ``last``, its loosest sequences get offset -1, to be dealt anew."""
    pieces = pieces.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
    lengths = pieces["length"].to_numpy()
    sequence, offset, left = best_fit(lengths, capacity)
    gap = len(left) - lower_bound(lengths, capacity)
    if not last:
        # a group that cannot do better still shares its one unfilled sequence
        given = np.argsort(-left, kind="stable")[: 1 + 16 * gap]
        given = given[left[given] > 0]
        offset = np.where(np.isin(sequence, given), -1, offset)
    return pieces.assign(sequence_id=sequence, offset=offset)


def _packer(turn: int, capacity: int, last: bool):
    """Packs a group under sequence numbers of its own."""

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        out = pack_group(group.drop(columns="dealt"), capacity, last)
        return out.assign(sequence_id=out["sequence_id"] + (turn << 58) + (int(key[0]) << 26))

    return pack


def packed(pieces: DataFrame, capacity: int = CAPACITY, group_size: int = GROUP, rounds: int = 6) -> DataFrame:
    """The pieces with sequence_id and offset; groups hold about ``group_size`` pieces each."""
    waiting, placed = staged(pieces, "pieces"), None
    schema = f"doc_id long, {PIECES}, sequence_id long, offset long"
    for turn in range(rounds):
        groups = max(1, -(-waiting.count() // group_size))
        last = groups == 1 or turn == rounds - 1
        dealt = waiting.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups)))
        done = staged(dealt.groupBy("dealt").applyInPandas(_packer(turn, capacity, last), schema), "packed")
        now = done.where("offset >= 0")
        placed = now if placed is None else placed.union(now)
        if last:
            return placed
        waiting = done.where("offset < 0").drop("sequence_id", "offset")
    return placed


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed(token_pieces(docs, os.path.join(folder, "word_bpe_49k.json")))


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens."""
    return pack_documents(table(spark, source_dir, "documents"))
