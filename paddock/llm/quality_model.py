"""A quality classifier whose every decision can be read from lookup tables.

The model is a generalised additive model with pairwise interactions.  Each
feature of a text falls into a bin; a score is the sum of one table entry per
feature and one per chosen pair of features.  The tables are learned by cyclic
boosting: round after round, each feature in turn gets a shallow tree fitted to
what the model still gets wrong, added to its table at a low rate.

Fitting uses a bounded sample (``max_rows``) of labelled documents; features are
counted on the executors over whole texts.

Defined results: a null text counts as empty and is scored like one; several
labels of one document count as the lowest; repeated rows get equal scores;
without labels every score is 1; an empty table gives an empty result; extra
columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import table

FEATURES = ("words", "word_length", "capitals", "digits", "symbols", "stops", "bars", "distinct", "echoes", "same_lines", "commonest_byte", "line_words")
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&<>@^~=_", b"!?", b"|"), 1):
    _KINDS[list(_bytes)] = _kind


def features(text: str) -> list[float]:
    """Shares and means that tell prose from junk, in the order of FEATURES."""
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, weights=counts, minlength=6)[1:] / max(len(data), 1)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n = max(len(words), 1)
    return [
        np.log1p(len(words)),
        len(data) / n,
        *kinds,
        len(set(words)) / n**0.8,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / max(len(lines), 1),
        counts.max() / max(len(data), 1),
        np.log1p(n / max(len(lines), 1)),
    ]


def step_tree(gain: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree over ordered bins with few leaves: the value of each bin."""
    cuts = [0, len(gain)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for low, high in zip(cuts, cuts[1:]):
            if high - low > 1:
                g, w = np.cumsum(gain[low:high]), np.cumsum(weight[low:high])
                left, right = g[:-1] ** 2 / (w[:-1] + 1), (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
                better = left + right - g[-1] ** 2 / (w[-1] + 1)
                at = int(better.argmax())
                best = max(best, (better[at], low + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    sums = np.add.reduceat(gain, cuts[:-1]) / (np.add.reduceat(weight, cuts[:-1]) + 1)
    return np.repeat(sums, np.diff(cuts))


def cross_tree(gain: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best split of a grid into four quarters: how much it explains, and the value of each cell."""
    g, w = gain.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = lambda s: (s[:-1, :-1], s[:-1, -1:] - s[:-1, :-1], s[-1:, :-1] - s[:-1, :-1], s[-1, -1] - s[:-1, -1:] - s[-1:, :-1] + s[:-1, :-1])
    sums, sizes = quarters(g), quarters(w)
    explained = sum(a**2 / (b + 1) for a, b in zip(sums, sizes))
    i, j = np.unravel_index(explained.argmax(), explained.shape)
    values = np.array([a[i, j] / (b[i, j] + 1) for a, b in zip(sums, sizes)]).reshape(2, 2)
    sides = [np.repeat([0, 1], [k + 1, len(gain) - k - 1]) for k in (i, j)]
    return float(explained[i, j]), values[np.ix_(*sides)]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` names the interacting features."""

    edges: list[np.ndarray]
    start: float
    single: np.ndarray
    pairs: list[tuple[int, int]] = field(default_factory=list)
    double: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, column, side="right") for e, column in zip(self.edges, x.T)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 per row."""
        bins = self.bins(x)
        total = self.start + sum(t[b] for t, b in zip(self.single, bins)) + sum(t[bins[i], bins[j]] for t, (i, j) in zip(self.double, self.pairs))
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 200, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Learn the tables of single features, then those of the pairs that explain most of the rest."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    share = np.clip(y.mean(), 0.01, 0.99)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((x.shape[1], bins)))
    at, total = model.bins(x), np.full(len(y), model.start)

    def left_over() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for i, own in enumerate(at):
            tree = rate * step_tree(*(np.bincount(own, v, bins) for v in left_over()))
            model.single[i] += tree
            total += tree[own]

    cells = {(i, j): at[i] * bins + at[j] for i, j in combinations(range(len(at)), 2)}
    grid = lambda own: [np.bincount(own, v, bins * bins).reshape(bins, bins) for v in left_over()]
    model.pairs = sorted(cells, key=lambda pair: -cross_tree(*grid(cells[pair]))[0])[:pairs]
    model.double = [np.zeros((bins, bins)) for _ in model.pairs]
    for _ in range(rounds // 4):
        for values, pair in zip(model.double, model.pairs):
            tree = rate * cross_tree(*grid(cells[pair]))[1]
            values += tree
            total += tree.ravel()[cells[pair]]
    return model


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> AdditiveModel | None:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and label (0 or 1).  Of rows that share a doc_id one counts, chosen by a hash of its text.
    """
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    counted = F.pandas_udf(lambda texts: texts.map(lambda t: features(t or "")), "array<double>")
    # the sample has max_rows rows of two numbers at most
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy("doc_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    rows = sample.select("doc_id", "label", counted("text").alias("x"))
    rows = sorted(rows.collect(), key=lambda r: (r["doc_id"], r["x"]))
    return boost(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows], float)) if rows else None


def scored(model: AdditiveModel | None, text: Column) -> Column:
    """The score of a text column."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            known = model is not None and len(texts) > 0
            yield pd.Series(model.score(np.array([features(t or "") for t in texts])) if known else np.ones(len(texts)))

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document; labels of a fifth of them are never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), scored(model, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
