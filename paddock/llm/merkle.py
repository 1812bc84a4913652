"""A Merkle manifest of a dataset, and proofs that single documents are unchanged.

Every document is a leaf: the hash of its fields.  Per source, leaves in order
of doc_id form a tree in which up to 16 neighbours share a parent; the roots of
the sources form another tree, whose root stands for the whole dataset.

Trees are cut into aligned blocks of at most 4,096 leaves, and the roots of the
blocks are the leaves of the next tier of blocks.  A block keeps its nodes in a
van Emde Boas layout: the tree is split at half its height, the upper part comes
first, then the subtrees below it from left to right, each laid out likewise.
A node's address follows from its depth and index alone, so building a block
and collecting siblings need no pointers, and a path touches few cache lines.

Defined results: null fields count as absent; documents without doc_id or source
come first; repeated rows are leaves of their own; an empty table has an empty
manifest and no proofs; extra columns do not matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.ordering import running, sliced
from paddock.llm.staging import staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16
#: The most leaves of a block, a power of the fanout.
LEAVES = FANOUT**3
DIGEST = 64


@dataclass
class Manifest:
    """``leaves``: source, doc_id, copy, leaf, tree, block, index (in the block).  ``blocks``: tree, subroot, block, levels, nodes
    and, from the block's root up to the dataset's, the siblings ``above``.  ``root``: None without
    documents."""

    leaves: DataFrame
    blocks: DataFrame
    root: str | None


def digest(data: bytes) -> bytes:
    return hashlib.sha256(data).hexdigest().encode()


def leaf(columns: tuple[str, ...] = FIELDS) -> Column:
    """The hash of a document's fields, each with its length."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(c), F.lit(":"), c)) for c in text]), 256)


# one block ------------------------------------------------------------------


def nodes_of(height: int) -> int:
    """Nodes of a full tree with ``height`` levels of nodes."""
    return (FANOUT**height - 1) // (FANOUT - 1)


def address(height: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` (the root's is 0) lie in a tree of ``height`` levels."""
    if height == 1:
        return index
    top = height // 2
    if depth < top:
        return address(top, depth, index)
    under = FANOUT ** (depth - top)  # nodes of this level in each lower subtree
    return nodes_of(top) + index // under * nodes_of(height - top) + address(height - top, depth - top, index % under)


def built(leaves: list[bytes], levels: int) -> np.ndarray:
    """The nodes of a block in their layout; absent ones are empty.  The root comes first."""
    nodes = np.zeros(nodes_of(levels + 1), f"S{DIGEST}")
    for depth in range(levels, -1, -1):
        nodes[address(levels + 1, depth, np.arange(len(leaves)))] = leaves
        leaves = [digest(b"".join(leaves[i : i + FANOUT])) for i in range(0, len(leaves), FANOUT)]
    return nodes


class Block:
    """Reads the paths of a stored block."""

    def __init__(self, nodes: bytes, levels: int):
        self.nodes, self.levels, self.runs = np.frombuffer(nodes, f"S{DIGEST}"), levels, {}

    def run(self, depth: int, first: int) -> bytes:
        """The digests of the up to 16 neighbours that start with node ``first``."""
        if (depth, first) not in self.runs:
            self.runs[depth, first] = b"".join(self.nodes[address(self.levels + 1, depth, first + np.arange(FANOUT))])
        return self.runs[depth, first]

    def path(self, index: int) -> list[bytes]:
        """From leaf ``index`` up to the root: the siblings left and right of each node on the way."""
        out = []
        for depth in range(self.levels, 0, -1):
            index, place = divmod(index, FANOUT)
            run, at = self.run(depth, index * FANOUT), place * DIGEST
            out += [run[:at], run[at + DIGEST :]]
        return out


def folded(leaf: bytes, path: list[bytes]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(path[::2], path[1::2]):
        leaf = digest(left + leaf + right)
    return leaf


# whole trees ------------------------------------------------------------------


def _tiers(leaves: DataFrame, span: int) -> list[DataFrame]:
    """Blocks of all trees, tier by tier; ``leaves`` has tree, n (the tree's leaves), place and digest."""

    def block(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        digests, levels = [d.encode() for d in group.sort_values("place")["digest"]], 0
        while FANOUT**levels < min(key[1], span):
            levels += 1
        return pd.DataFrame([(*key, levels, built(digests, levels).tobytes())])

    tiers = []
    while True:
        grouped = leaves.groupBy("tree", "n", F.floor(F.col("place") / span).alias("block"))
        tiers.append(staged(grouped.applyInPandas(block, "tree long, n long, block long, levels int, nodes binary"), "merkle-blocks"))
        higher = tiers[-1].where(F.col("n") > span)
        if not higher.limit(1).count():
            return tiers
        leaves = higher.select("tree", F.ceil(F.col("n") / span).alias("n"), F.col("block").alias("place"), _root().alias("digest"))


def _root() -> Column:
    return F.substring("nodes", 1, DIGEST).cast("string")


def _roots(tiers: list[DataFrame], span: int) -> DataFrame:
    """The root of every tree."""
    tops = [tier.where(F.col("n") <= span) for tier in tiers]
    return reduce(DataFrame.union, tops).select("tree", _root().alias("digest"))


def _leaf_paths(blocks: DataFrame, span: int) -> DataFrame:
    """For every leaf (tree, place) of every block, the siblings ``above`` it up to the dataset's root."""

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block, first = Block(row.nodes, row.levels), row.block * span
                count = min(span, row.n - first)
                above = [[part.decode() for part in block.path(i)] + list(row.above) for i in range(count)]
                yield pd.DataFrame({"tree": row.tree, "place": first + np.arange(count), "above": above})

    return blocks.mapInPandas(paths, "tree long, place long, above array<string>")


def _with_paths(tiers: list[DataFrame], above_roots: DataFrame, span: int) -> DataFrame:
    """The lowest tier with the siblings above every block; ``above_roots`` has them per tree."""
    higher = None
    for tier in reversed(tiers):
        whole = tier.where(F.col("n") <= span).join(above_roots, "tree")
        if higher is not None:
            places = _leaf_paths(higher, span).withColumnRenamed("place", "block")
            whole = whole.unionByName(tier.where(F.col("n") > span).join(places, ["tree", "block"]))
        higher = staged(whole, "merkle-paths")
    return higher


def _numbered(docs: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """Source, doc_id, leaf and copy, a number that tells rows with equal ids apart."""
    order = ["source", "doc_id", "leaf"]
    rows = sliced(docs.select("source", "doc_id", leaf().alias("leaf")), order, name)
    return running(rows, order[:2], order[2:], {"copy": F.lit(1)}), order


def build(docs: DataFrame, span: int = LEAVES) -> Manifest:
    """The manifest of ``docs``, which has the columns doc_id, source, lang, n_chars and text.

    ``span`` is the most leaves of a block, a power of 16.
    """
    rows, order = _numbered(docs, "merkle-leaves")
    rows = running(rows, order[:1], order[1:], {"number": F.lit(1)}).withColumn("place", F.col("number") - 1)
    sources = sliced(rows.groupBy("source").agg(F.count("*").alias("n")), ["source"], "merkle-sources")
    sources = running(sources, [], ["source"], {"number": F.lit(1)})
    sources = staged(sources.select(F.col("source").alias("its_source"), "n", (F.col("number") - 1).alias("tree")), "merkle-sources")
    leaves = rows.join(sources, rows["source"].eqNullSafe(sources["its_source"]))
    block = F.floor(F.col("place") / span).alias("block")
    leaves = staged(leaves.select(*order, "copy", "tree", "n", "place", block, (F.col("place") % span).alias("index")), "merkle-places")

    tiers = _tiers(leaves.select("tree", "n", "place", F.col("leaf").alias("digest")), span)
    subroots = _roots(tiers, span)
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(sources.count()).alias("n"), F.col("tree").alias("place"), "digest")
    upper = _tiers(tops, span)
    root = _roots(upper, span).first()
    top = docs.sparkSession.createDataFrame([(0, [])], "tree long, above array<string>")
    above = _leaf_paths(_with_paths(upper, top, span), span).select(F.col("place").alias("tree"), "above")
    blocks = _with_paths(tiers, above, span).join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    return Manifest(leaves, blocks, root and root["digest"])


def _prove(key: tuple, leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root for the leaves of one block."""
    stored = blocks.iloc[0]
    block, above = Block(stored["nodes"], stored["levels"]), [part.encode() for part in stored["above"]]
    proofs, roots = [], []
    for index, received in zip(leaves["index"], leaves["received"]):
        path = block.path(index) + above
        proofs.append(hashlib.sha256(b"".join(path)).hexdigest())
        roots.append(received and folded(received.encode(), path).decode())
    return leaves[["doc_id", "leaf"]].assign(subroot=stored["subroot"], proof_sha256=proofs, folded_root=roots)


def verified(manifest: Manifest, received: DataFrame) -> DataFrame:
    """Checks documents as received against the manifest of the originals.

    One row per leaf: doc_id, leaf, subroot, root, proof_sha256 (the hash of all
    siblings on the way to the root), folded_root (what the received document
    and these siblings lead to; null if it did not arrive) and verified.
    """
    arrived = _numbered(received, "merkle-received")[0]
    arrived = arrived.select(*[F.col(c).alias(f"its_{c}") for c in ("source", "doc_id", "copy")], F.col("leaf").alias("received"))
    same = [manifest.leaves[c].eqNullSafe(arrived[f"its_{c}"]) for c in ("source", "doc_id", "copy")]
    leaves = manifest.leaves.join(arrived, same, "left").select("tree", "block", "index", "doc_id", "leaf", "received")
    schema = f"doc_id {dict(leaves.dtypes)['doc_id']}, leaf string, subroot string, proof_sha256 string, folded_root string"
    checked = leaves.groupBy("tree", "block").cogroup(manifest.blocks.groupBy("tree", "block")).applyInPandas(_prove, schema)
    root = F.lit(manifest.root).cast("string")
    return checked.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
