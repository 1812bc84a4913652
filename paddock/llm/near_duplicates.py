"""Near-duplicate documents found with SetSketch registers.

A document is the set of its word shingles.  Each of its registers holds the
minimum of an exponentially distributed hash over that set, truncated to an
exponentially spaced scale, so registers of a union are the maxima of the
registers of its parts, and two sets agree in a register about as often as
their Jaccard similarity.  Documents that agree in a whole band of registers are candidates;
a joint likelihood over their registers drops the hopeless ones; the rest is
confirmed on the full shingle sets.

Equal sets collapse to one class first.  Within a bucket every member is first
compared with one hub, which links most large groups in linear work and leaves
nothing to compare in most small ones.  Members that stay outside the bucket's
commonest component are then compared exactly with all others but the hubs, in
blocks of bounded size, so that no link is lost and no group is expanded into
all its pairs.

Defined results: a null or empty text has no shingles and links with nothing; a
text shorter than a shingle counts as one shingle; rows without a doc_id are
never linked; rows that repeat a text share a component; an empty table gives
an empty result; extra columns do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import components
from paddock.llm.staging import scratch, staged, table

BANDS, BAND = 25, 5
REGISTERS = BANDS * BAND
#: Scale of the registers: base of the spacing, rate of the exponentials, largest value.
BASE, RATE, TOP = 1.001, 20.0, 32767
CACHED_WORDS = 200_000
#: Rows of either side that one comparison of blocks holds, and columns of its matrices.
BLOCK, COLUMNS = 512, 4096
_MIX = np.random.default_rng(20).integers(0, 2**63, (3, REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    """64-bit hashes of words, computed once per word."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str, size: int, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words, A-Z lower-cased."""
    words = text.encode("utf-8", "replace").lower().split()  # bytes split at ASCII white space only
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    if len(hashes) > CACHED_WORDS:
        hashes.clear()
    if 0 < len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(values.tobytes(), seed=len(words))], np.uint64)
    rolled = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        rolled = (rolled ^ values[i : i + len(rolled)]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
    return np.unique(rolled)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a non-empty set."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 512):
        mixed = np.multiply.outer(_MIX[0], shingles[start : start + 512])
        mixed += _MIX[1][:, None]
        np.minimum(low, mixed.min(axis=1), out=low)
    spaced = -np.log1p(-np.minimum((low.astype(np.float64) + 1) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(spaced) / np.log(BASE)), 0, TOP).astype(np.int16)


def _sketched(text: Column, size: int) -> Column:
    """A struct of n, node (a 128-bit digest of the set) and registers."""

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text or "", size, hashes)
                known = len(shingles) > 0
                node = xxhash.xxh3_128_digest(shingles.tobytes()) if known else None
                rows.append((len(shingles), node, registers(shingles) if known else None))
            yield pd.DataFrame(rows, columns=["n", "node", "registers"])

    sketch.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(sketch, "n long, node binary, registers array<smallint>")(text)


def _shingled(text: Column, size: int) -> Column:
    """The full shingle set."""

    def shingle(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _WordHashes()
        for texts in batches:
            yield pd.Series([shingle_set(text or "", size, hashes).view(np.int64) for text in texts])

    shingle.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(shingle, "array<bigint>")(text)


def likely(pairs: pd.DataFrame, similarity: float, slack: float = 10.0) -> np.ndarray:
    """Whether registers allow the similarity: a joint likelihood-ratio test per pair.

    ``pairs`` has set sizes n_a and n_b and the numbers of registers in which a
    is greater, b is greater, and both are equal.  ``slack`` is the log-likelihood
    a pair may fall short of its best similarity; 10 lies beyond four standard
    deviations.
    """
    share = (pairs["n_a"] / (pairs["n_a"] + pairs["n_b"])).to_numpy()[:, None]
    most = np.minimum(share / (1 - share), (1 - share) / share)
    grid = np.linspace(0, 1, 101)[None, :] * most
    tail = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    above, below = tail(share - (1 - share) * grid), tail((1 - share) - share * grid)
    log = lambda p: np.log(np.maximum(p, 1e-9))
    fit = (
        pairs["above"].to_numpy()[:, None] * log(above)
        + pairs["below"].to_numpy()[:, None] * log(below)
        + pairs["equal"].to_numpy()[:, None] * log(1 - above - below)
    )
    enough = np.where(grid >= similarity - 0.005, fit, -np.inf).max(axis=1)
    return enough >= fit.max(axis=1) - slack


def _count(left: str, right: str, test) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda x, y: test(x, y).cast("int")), F.lit(0), lambda total, x: total + x)


def confirmed(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets reach the similarity."""

    @F.pandas_udf("boolean")
    def possible(n_a: pd.Series, n_b: pd.Series, above: pd.Series, below: pd.Series, equal: pd.Series) -> pd.Series:
        frame = pd.DataFrame({"n_a": n_a, "n_b": n_b, "above": above, "below": below, "equal": equal})
        return pd.Series(likely(frame, percent / 100))

    side = lambda frame, column, end: frame.select(F.col("node").alias(end), F.col(column).alias(f"{column}_{end}"), *[F.col("n").alias(f"n_{end}")] * (column == "registers"))
    estimated = (
        pairs.join(side(sketches, "registers", "a"), "a")
        .join(side(sketches, "registers", "b"), "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .select(
            "a",
            "b",
            "n_a",
            "n_b",
            _count("registers_a", "registers_b", lambda x, y: x > y).alias("above"),
            _count("registers_a", "registers_b", lambda x, y: x < y).alias("below"),
        )
        .where(possible("n_a", "n_b", "above", "below", REGISTERS - F.col("above") - F.col("below")))
        .select("a", "b", "n_a", "n_b")
    )
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        estimated.join(side(sets, "shingles", "a"), "a")
        .join(side(sets, "shingles", "b"), "b")
        .where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared))
        .select("a", "b")
    )


def _mixed_buckets(buckets: DataFrame, links: DataFrame | None) -> DataFrame:
    """The members (bucket, node, root) of buckets that hold more than one component.

    Every row also has its bucket's commonest root, ``main``, the number of its
    members, and how many of them are ``outside`` that component.
    """
    if links is None:
        placed = buckets.withColumn("root", F.col("node"))
    else:
        placed = buckets.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = (
        placed.groupBy("bucket", "root")
        .agg(F.count("*").alias("members"))
        .groupBy("bucket")
        .agg(F.max_by("root", F.struct("members", "root")).alias("main"), F.sum("members").alias("members"), F.max("members").alias("most"))
        .where("members > most")
        .select("bucket", "main", "members", (F.col("members") - F.col("most")).alias("outside"))
    )
    return staged(placed.join(main, "bucket"), "mixed-buckets")


def linked(docs: DataFrame, words: int = 5, percent: int = 80, hub_rounds: int = 2) -> DataFrame:
    """Doc_id, n_shingles, component_id (its component's smallest doc_id) and kept for every row of ``docs``.

    Also ``root``, which names the component, and ``text_hash``: they tell rows
    apart that share a doc_id.
    """
    with scratch(docs.sparkSession):
        return staged(_linked(docs, words, percent, hub_rounds), "near-copies", keep=True)


def _linked(docs: DataFrame, words: int, percent: int, hub_rounds: int) -> DataFrame:
    sketched = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _sketched(docs["text"], words).alias("s"))
    rows = staged(sketched.select("doc_id", "text_hash", "s.*"), "sketches")
    classes = staged(
        rows.where("node IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("node")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.first("n").alias("n"), F.first("registers").alias("registers"))
        .withColumn("first_id", F.col("first.doc_id")),
        "classes",
    )
    keys = [F.xxhash64(F.lit(i), F.slice("registers", i * BAND + 1, BAND)) for i in range(BANDS)]
    buckets = classes.select("node", F.explode(F.array(*keys)).alias("bucket"))
    # similar documents meet in several buckets: of buckets with the same members, one is enough
    digests = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("size"), *digests).where("size > 1")
    crowded = crowded.groupBy("size", "members_0", "members_1").agg(F.min("bucket").alias("bucket")).select("bucket")
    buckets = staged(buckets.join(crowded, "bucket"), "buckets")

    candidates = staged(buckets.select("node").distinct().join(classes, "node"), "candidates")
    # only the texts that stand for a candidate class are shingled again
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(candidates.select("first.*", "node"), ["doc_id", "text_hash"])
    sets = staged(texts.dropDuplicates(["node"]).select("node", _shingled(F.col("text"), words).alias("shingles")), "shingle-sets")

    links = None
    for turn in range(hub_rounds):
        mixed = _mixed_buckets(buckets, links)
        order = F.xxhash64("node", F.lit(turn), *["bucket"] * (turn > 0))
        hubs = mixed.where("root = main" if turn else "true").groupBy("bucket").agg(F.min_by(F.struct("node", "root"), order).alias("hub"))
        pairs = mixed.join(hubs, "bucket").where("root <> hub.root").select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))
        found = staged(confirmed(pairs.distinct(), candidates, sets, percent), "confirmed")
        # a hub has met all members of its bucket
        buckets = staged(buckets.join(hubs.select("bucket", "hub.node"), ["bucket", "node"], "left_anti"), "buckets")
        links = found if links is None else links.union(found)
    links = links.union(staged(_remaining(_mixed_buckets(buckets, links), sets, percent), "confirmed"))

    roots = components(links)
    first = classes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = first.groupBy("root").agg(F.min("first_id").alias("component_id"))
    membership = first.join(lowest, "root").select("node", "root", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(membership, "node", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        F.coalesce("root", "node").alias("root"),
        "text_hash",
    )


def block_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the ``outer`` rows of a block and its other rows, at most one per row and component.

    The sizes of all intersections come from products of 0/1 matrices over the
    shingles that both sides have.
    """
    few, every = block[block["outer"]], block[~block["outer"]]
    flat = [np.concatenate(list(side["shingles"])) if len(side) else np.zeros(0, np.int64) for side in (few, every)]
    rows = [np.repeat(np.arange(len(side)), side["shingles"].map(len)) for side in (few, every)]
    common = np.intersect1d(*flat)
    shared = np.zeros((len(few), len(every)), np.float32)
    places = [np.searchsorted(common, values) for values in flat]
    present = [np.append(common, 0)[at] == values for at, values in zip(places, flat)]
    for start in range(0, len(common), COLUMNS):
        matrices = []
        for side, row, at, here in zip((few, every), rows, places, present):
            chosen = here & (at >= start) & (at < start + COLUMNS)
            matrix = np.zeros((len(side), min(COLUMNS, len(common) - start)), np.float32)
            matrix[row[chosen], at[chosen] - start] = 1
            matrices.append(matrix)
        shared += matrices[0] @ matrices[1].T
    sizes = few["shingles"].map(len).to_numpy()[:, None] + every["shingles"].map(len).to_numpy()[None, :]
    apart = few["root"].to_numpy()[:, None] != every["root"].to_numpy()[None, :]
    a, b = np.nonzero(apart & (100 * shared >= percent * (sizes - shared)))
    found = pd.DataFrame({"a": few["node"].to_numpy()[a], "b": every["node"].to_numpy()[b], "root": every["root"].to_numpy()[b]})
    return found.drop_duplicates(["a", "root"])[["a", "b"]]


def _remaining(mixed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between members of a bucket that lie in different components.

    A bucket's outside members meet all its members, block by block; a bucket of
    any size is spread over as many groups as it has pairs of blocks.
    """
    blocks = lambda size: F.ceil(F.col(size) / BLOCK).cast("int")
    part = lambda size: F.pmod(F.xxhash64("node"), blocks(size)).cast("int")
    each = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    columns = ["bucket", "node", "root"]
    few = mixed.where("root <> main").select(*columns, F.lit(True).alias("outer"), part("outside").alias("i"), each("members").alias("j"))
    every = mixed.select(*columns, F.lit(False).alias("outer"), each("outside").alias("i"), part("members").alias("j"))
    return (
        few.union(every)
        .join(sets, "node")
        .groupBy("bucket", "i", "j")
        .applyInPandas(lambda block: block_links(block, percent), "a binary, b binary")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of others: one row per component stays, that with the smallest doc_id.

    Rows that share a doc_id are judged by their own texts; of those in one
    component, one stays.  Rows without words or doc_id all stay.
    """
    found = linked(docs)
    same = ["doc_id", "root"]
    first = found.where("kept AND doc_id IS NOT NULL AND root IS NOT NULL").groupBy(*same)
    shared = staged(first.agg(F.min("text_hash").alias("first"), F.count("*").alias("n")).where("n > 1"), "shared-ids")
    others = found.where("kept").join(shared, same).where("text_hash <> first")
    lost = found.where("NOT kept").select("doc_id", "text_hash").union(others.select("doc_id", "text_hash")).distinct()
    lost, repeated = staged(lost, "lost"), shared.select("doc_id", F.col("first").alias("text_hash"))

    def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, (rows["doc_id"] == keys["doc_id"]) & (F.xxhash64(rows["text"]) == keys["text_hash"]), how)

    left = among(docs, lost, "left_anti")
    return among(left, repeated, "left_anti").union(among(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their four-word shingles."""
    return linked(table(spark, source_dir, "documents"), words=4).drop("root", "text_hash")
