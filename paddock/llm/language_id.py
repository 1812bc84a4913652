"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit reads the
character trigrams of a text and predicts that bit; the text gets the language
whose codeword costs least against all predictions, where bits that are
predicted reliably weigh more.  A single wrong bit therefore does not change
the answer, and a small gap to the runner-up marks an ambiguous text.  A text
that is ambiguous, or far from every codeword, is in none of the languages,
unless it is too short to tell.

The classifiers are fitted on a bounded sample (``max_rows``) of labelled
documents; counting trigrams, for fitting and for prediction, runs on the
executors over whole texts.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
repeated rows get equal answers; with no labelled rows every text is ``und``,
and filtering keeps every text with a letter; an empty table gives an empty result; extra columns are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.staging import table

UNKNOWN = "und"
BUCKETS = 4096
CHUNK = 256
PREDICTION = "lang_pred string, score double, ambiguous boolean, identified boolean"
#: A text is in a known language from this gap to the runner-up on, and up to this
#: loss to the nearest codeword (a text that says nothing about any bit has loss 1).
LEAST_GAP, MOST_LOSS = 0.2, 0.8
#: Characters below which a text is too short to be told from the known languages, and stays.
SHORT = 20


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram occurs in the lower-cased text."""
    data = np.frombuffer(f"  {text.lower()} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    mixed = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761)
    return np.bincount(mixed >> np.uint32(20), minlength=BUCKETS)


def unit_rows(counts: np.ndarray) -> np.ndarray:
    """Damped counts of equal length, so that long and short texts compare."""
    damped = np.sqrt(counts, dtype=np.float32)
    return damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1e-9)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """An (n, bits) matrix of -1 and 1 whose rows lie far apart.

    Up to six languages use every way to split them in two; more use the best
    of several random codes.
    """
    if n <= 6:
        splits = np.arange(2 ** max(n - 1, 1) - 1)
        bits = (splits[None, :] >> np.arange(max(n - 1, 1))[:, None]) & 1
        return np.vstack([np.ones((1, len(splits))), 2 * bits - 1])[:n].astype(np.float32)
    rng = np.random.default_rng(seed)
    codes = [rng.choice([-1.0, 1.0], size=(n, int(10 * np.ceil(np.log2(n))))) for _ in range(50)]
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * c.shape[1] * np.eye(n))).astype(np.float32)


@dataclass(frozen=True)
class Codebook:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    least_gap: float = 0.0
    most_loss: float = np.inf

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The decoded classifier outputs of each text."""
        return self.decode(unit_rows(np.stack([trigram_counts(t) for t in texts])) @ self.weights)

    def decode(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Index of the language, probability, gap to the runner-up, and loss to the nearest codeword, per row."""
        margins = bits[:, None, :] * self.codes[None, :, :]
        loss = np.square(np.maximum(0, 1 - margins)) @ self.trust
        odds = np.exp(-8 * (loss - loss.min(axis=1, keepdims=True)))
        share = odds / odds.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        gap = ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0)
        return share.argmax(axis=1), ranked[:, -1], gap, loss.min(axis=1)

    def fitted_limits(self, bits: np.ndarray, truth: np.ndarray) -> Codebook:
        """This codebook with limits that accept 99 in 100 of the held-out rows it gets right."""
        best, _, gap, loss = self.decode(bits)
        right = best == truth
        if not right.any():
            return self
        least, most = np.quantile(gap[right], 0.01), np.quantile(loss[right], 0.99)
        return replace(self, least_gap=min(LEAST_GAP, float(least)), most_loss=max(MOST_LOSS, float(most)))


def _ridge(gram: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Least-squares weights with a penalty, one per row; ``gram`` holds the products of all pairs of rows."""
    damped = gram + penalty * np.eye(len(gram), dtype=np.float32)
    return np.linalg.solve(damped, y).astype(np.float32)


def fit(labelled: DataFrame, max_rows: int = 3000, penalty: float = 0.1) -> Codebook | None:
    """Fit one classifier per code bit on at most ``max_rows`` rows, spread evenly over the languages.

    ``labelled`` has doc_id, text and lang.  The rows are chosen by a hash of
    doc_id; a fifth of them sets the trust in each bit and the limits for rejecting a text.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    quota = max(max_rows // len(languages), 2)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, int(1.5e6 * quota / sizes[k]) + 1000)])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    counted = F.pandas_udf(lambda texts: texts.map(lambda t: unit_rows(trigram_counts(t)[None]).astype(np.float16).tobytes()), "binary")
    rows = (
        known.where(draw < share[F.col("lang")])
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= quota)
        .select("lang", counted("text").alias("trigrams"))
        .collect()
    )
    # half precision halves what the driver receives
    x = np.empty((len(rows), BUCKETS), np.float32)
    for i, r in enumerate(rows):
        x[i] = np.frombuffer(r["trigrams"], np.float16)
    codes = codewords(len(languages))
    truth = np.array([languages.index(r["lang"]) for r in rows])
    y = codes[truth]
    del rows
    gram = x @ x.T
    check = np.arange(len(x)) % 5 == 0
    if check.all():
        check[:] = False
    trial = gram[np.ix_(check, ~check)] @ _ridge(gram[np.ix_(~check, ~check)], y[~check], penalty)
    wrong = (np.sign(trial) != y[check]).mean(axis=0) if check.any() else np.zeros(codes.shape[1])
    trust = np.log((1.01 - wrong) / (wrong + 0.01)).clip(0.05)
    model = Codebook(languages, codes, x.T @ _ridge(gram, y, penalty), (trust / trust.sum()).astype(np.float32))
    return model.fitted_limits(trial, truth[check]) if check.any() else model


def predicted(model: Codebook | None, text: Column, least_gap: float = LEAST_GAP) -> Column:
    """A struct of lang_pred, score, ambiguous and identified for a text column."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score, unsure = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            sure = np.zeros(len(texts), bool)
            lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model else []
            for start in range(0, len(lettered), CHUNK):
                chosen = lettered[start : start + CHUNK]
                best, share, gap, loss = model.predict([texts.iat[i] for i in chosen])
                score[chosen], unsure[chosen] = share, gap < least_gap
                sure[chosen] = (gap >= model.least_gap) & (loss <= model.most_loss) | [len(texts.iat[i]) < SHORT for i in chosen]
                for i, k in zip(chosen, best):
                    lang[i] = model.languages[k]
            yield pd.DataFrame({"lang_pred": lang, "score": score, "ambiguous": unsure, "identified": sure})

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(predict, PREDICTION)(text)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents written in one of the languages that the labels name.

    Without any labels nothing tells the languages apart; then every text with a letter stays.
    """
    model = fit(docs)
    return docs.where(docs["text"].rlike("\\p{L}") if model is None else predicted(model, docs["text"])["identified"])


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is never learned from."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    model = fit(docs.where("NOT held_out"))
    return docs.select("doc_id", "held_out", predicted(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.ambiguous"
    )
