"""The trie of conversation prefixes, with totals over whole subtrees.

Conversations that open with the same turns share the nodes of these turns.  A
node is named by its depth and its smallest member.  A turn's path from the
root is known by the XOR of hashes of its turns and their places, which can be
computed in slices however long a conversation is.

Subtree totals come from a centroid decomposition of the parent edges.  Every
component is split at the deepest node that holds more than half its weight.  The
component's total below that centroid is added to all nodes on the path from the
centroid to the component's top; then the parts go on alone.  Weights halve each
time, so few rounds are needed, however deep or lopsided the trie is.  Parts that
fit into a task are summed there.

Defined results: a null role or text counts as empty; turns without a number
come first; turns of a conversation that share a number go by role, then by the
hash of their content; repeated rows are turns of their own; rows without
conv_id are ignored; an empty table gives an empty trie; extra columns do not
matter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.ordering import running, sliced
from paddock.llm.staging import scratch, staged

WORD = r"[^\x20\x09-\x0D]+"
#: Weight (turns of all members) up to which a component is summed in one task.
TASK_WEIGHT = 50_000
NOTHING = hashlib.sha256(b"").hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Conv_id, position (from 1), content_a and content_b (a 128-bit hash) and n_words of every turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        F.xxhash64(role, text).alias("content_a"),
        F.xxhash64(F.lit(1), role, text).alias("content_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
    )
    order = ["turn", "role", "content_a", "content_b"]
    rows = running(sliced(rows, ["conv_id", *order], "turns"), ["conv_id"], order, {"position": F.lit(1)})
    return rows.select("conv_id", "position", "content_a", "content_b", "n_words")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every prefix of every conversation: its hash (a, b), its parent's, and ``rest``, the turns from its last one on."""
    roots = turns.select("conv_id").union(conversations.select("conv_id")).distinct()
    roots = roots.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("position", "content_a", "content_b", "n_words")])
    rows = sliced(turns.union(roots), ["conv_id", "position"], "prefixes")
    here = lambda seed: F.when(F.col("position") > 0, F.xxhash64(F.lit(seed), "position", "content_a", "content_b")).otherwise(0)
    rows = running(rows, ["conv_id"], ["position"], {"a": here(2), "b": here(3)}, F.bit_xor)
    rows = running(rows, ["conv_id"], ["position"], {"rest": F.lit(1)}, backwards=True)
    parent = [F.col(name).bitwiseXOR(here(seed)).alias(f"parent_{name}") for name, seed in (("a", 2), ("b", 3))]
    return staged(rows.select("conv_id", F.col("position").alias("depth"), "a", "b", *parent, "rest", "n_words"), "prefixes")


def _named(rows: DataFrame, shared: DataFrame, up: int, name: str) -> DataFrame:
    """Adds the smallest member of each row's node, or with ``up`` = 1 of its parent.

    Nodes with one member need no lookup: it is the row's own conversation.
    """
    keys = ["parent_a", "parent_b"] if up else ["a", "b"]
    nodes = shared.select(F.col("depth") + up, "a", "b", "node").toDF("its_depth", "its_a", "its_b", "its_node")
    same = [rows["depth"] == nodes["its_depth"], rows[keys[0]] == nodes["its_a"], rows[keys[1]] == nodes["its_b"]]
    found = rows.join(nodes, same, "left").withColumn(name, F.coalesce("its_node", "conv_id"))
    return found.drop("its_depth", "its_a", "its_b", "its_node")


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined members that end at a node (node, depth, conv_id), in ascending order.

    Members are joined in many tasks; one hash per node then runs over the joined pieces.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pieces = batch.groupby(["node", "depth"], sort=False)["conv_id"]
            yield pieces.agg(first="min", members=lambda ids: ",".join(map(str, ids))).reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running_hash = None, None
        for batch in batches:
            done = []
            for node, depth, members in zip(batch["node"], batch["depth"], batch["members"]):
                if (node, depth) == current:
                    running_hash.update(b",")
                else:
                    if current:
                        done.append((*current, running_hash.hexdigest()))
                    current, running_hash = (node, depth), hashlib.sha256()
                running_hash.update(members.encode())
            yield pd.DataFrame(done, columns=["node", "depth", "ends_sha256"])
        if current:
            yield pd.DataFrame([(*current, running_hash.hexdigest())], columns=["node", "depth", "ends_sha256"])

    order = ["node", "depth", "conv_id"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(join, "node long, depth long, first long, members string")
    ordered = pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "first")
    return ordered.mapInPandas(digest, "node long, depth long, ends_sha256 string")


# subtree totals ------------------------------------------------------------------

#: The component that a node belongs to, named by its top node.
TOP = ["top", "top_depth"]


def _centroids(state: DataFrame, limit: int) -> DataFrame:
    """The centroid of every component heavier than ``limit``: few rows, as these weights add up to the whole."""
    heavy = state.groupBy(*TOP).agg(F.max("weight").alias("whole")).where(F.col("whole") > limit)
    # the nodes that hold more than half form a chain from the top; its end is the centroid
    chain = state.join(heavy, TOP).where(2 * F.col("weight") > F.col("whole")).groupBy(*TOP)
    found = chain.agg(F.max_by(F.struct("node", "weight"), "depth").alias("c"), F.max("depth").alias("centre_depth"))
    return staged(found.select(*TOP, F.col("c.node").alias("centre"), "centre_depth", F.col("c.weight").alias("centre_weight")), "centroids")


def _split(state: DataFrame, centroids: DataFrame, places: DataFrame, values: list[str]) -> DataFrame:
    """Splits components at their centroids and adds the totals below these along the paths to the tops.

    ``places`` tells, per conversation and depth, its node and that node's parent.
    """
    continues = (places["parent"] == centroids["centre"]) & (places["depth"] == centroids["centre_depth"] + 1)
    below = places.join(centroids, continues).select(F.col("conv_id").alias("node"), *TOP, F.col("place").alias("child"))
    on_path = (places["conv_id"] == centroids["centre"]) & places["depth"].between(centroids["top_depth"], centroids["centre_depth"])
    path = places.join(centroids, on_path).select(F.col("place").alias("node"), "depth", F.lit(True).alias("on_path"))

    marked = state.join(centroids, TOP, "left").join(below, ["node", *TOP], "left").join(path, ["node", "depth"], "left")
    is_below = F.coalesce((F.col("depth") > F.col("centre_depth")) & F.col("child").isNotNull(), F.lit(False))
    is_centre = F.coalesce((F.col("node") == F.col("centre")) & (F.col("depth") == F.col("centre_depth")), F.lit(False))
    marked = staged(marked.withColumns({"is_below": is_below, "is_centre": is_centre, "on_path": F.coalesce("on_path", F.lit(False))}), "marked-nodes")

    totals = marked.where("is_below OR is_centre").groupBy(*TOP).agg(*[F.sum(v).alias(f"below_{v}") for v in values])
    changed = {f"total_{v}": F.col(f"total_{v}") + F.when(F.col("on_path"), F.col(f"below_{v}")).otherwise(0) for v in values}
    changed |= {v: F.when(F.col("is_centre"), 0).otherwise(F.col(v)) for v in values}
    changed["weight"] = F.when(F.col("is_centre"), 0).when(F.col("on_path"), F.col("weight") - F.col("centre_weight")).otherwise(F.col("weight"))
    changed["top"] = F.when(F.col("is_centre"), F.col("node")).when(F.col("is_below"), F.col("child")).otherwise(F.col("top"))
    changed["top_depth"] = F.when(F.col("is_centre"), F.col("depth")).when(F.col("is_below"), F.col("centre_depth") + 1).otherwise(F.col("top_depth"))
    return staged(marked.join(totals, TOP, "left").withColumns(changed).select(*state.columns), "split-nodes")


def subtree_totals(nodes: DataFrame, places: DataFrame, values: list[str], limit: int = TASK_WEIGHT) -> DataFrame:
    """Adds ``total_<value>`` to every node: the sum over its subtree, itself included.

    ``nodes`` has node, depth, parent and weight, which must be summed over subtrees.
    """
    state = nodes.withColumns({"top": F.lit(nodes.agg(F.min("node")).first()[0]), "top_depth": F.lit(0).cast("long")})
    state = state.withColumns({f"total_{v}": F.lit(0).cast("long") for v in values})
    while (centroids := _centroids(state, limit)).limit(1).count():
        state = _split(state, centroids, places, values)

    def from_below(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("depth", ascending=False, ignore_index=True)
        at = {key: i for i, key in enumerate(zip(group["top"], group["top_depth"], group["node"], group["depth"]))}
        parents = [at.get(key) for key in zip(group["top"], group["top_depth"], group["parent"], group["depth"] - 1)]
        for value in values:
            sums = group[value].tolist()
            for i, parent in enumerate(parents):
                if parent is not None:
                    sums[parent] += sums[i]
            group[f"total_{value}"] += sums
        return group.drop(columns="task")

    tasks = max(1, state.count() // limit)
    dealt = state.withColumn("task", F.pmod(F.xxhash64(*TOP), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(from_below, state.schema).drop(*TOP, *values)


def trie(turns: DataFrame, conversations: DataFrame | None = None, limit: int = TASK_WEIGHT) -> DataFrame:
    """One row per node of the trie of ``numbered_turns``.

    conv_id (smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (words that members share with an earlier one, over
    the subtree), and ends_sha256 of the members that end at the node.
    ``conversations`` may name further ones (conv_id), which have no turns.
    """
    with scratch(turns.sparkSession):
        prefixes = _prefixes(turns, turns if conversations is None else conversations)
        grouped = prefixes.groupBy("depth", "a", "b").agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.sum("rest").alias("weight"),
            F.count_if(F.col("rest") > 1).alias("going_on"),
            *[F.max(c).alias(c) for c in ("n_words", "parent_a", "parent_b")],
        )
        grouped = staged(grouped, "nodes")
        shared = staged(grouped.where("n_convs > 1").select("depth", "a", "b", F.col("conv_id").alias("node")), "shared-nodes")
        nodes = _named(grouped, shared, 1, "parent").select(
            F.col("conv_id").alias("node"),
            "depth",
            "parent",
            "n_convs",
            "weight",
            (F.col("going_on") == 0).cast("long").alias("leaves"),
            ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved"),
        )
        places = _named(_named(prefixes, shared, 0, "place"), shared, 1, "parent").select("conv_id", "depth", "place", "parent", "rest")
        nodes, places = staged(nodes, "trie-nodes"), staged(places, "places")
        totals = subtree_totals(nodes, places, ["leaves", "saved"], limit)
        children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
        ends = _end_digests(places.where("rest = 1").select(F.col("place").alias("node"), "depth", "conv_id"))
        found = totals.join(children, ["node", "depth"], "left").join(ends, ["node", "depth"], "left")
        return staged(
            found.select(
                F.col("node").alias("conv_id"),
                "depth",
                F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
                "n_convs",
                F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.col("total_leaves").alias("n_leaves"),
                F.col("total_saved").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"),
            ),
            "trie",
            keep=True,
        )
