"""Additive effects of two crossed groupings, such as drivers and their cars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crossed_effects(rows: DataFrame, one: str, other: str, value: str, tolerance: float = 1e-10) -> tuple[DataFrame, DataFrame]:
    """The effects, per value of ``one`` and per value of ``other``, that explain ``value`` best.

    They minimise the squared errors of ``value`` as the sum of both effects,
    plus the squares of all effects, which makes them unique.  Returns
    (``one``, effect) and (``other``, effect).

    Rows are first summed per pair of groups.  The effects of ``other`` follow
    from those of ``one``, which conjugate gradients find: each step sends one
    number per group over the pairs and back, and is checkpointed.  Keys must
    not be null; use a struct for a key of several columns.
    """
    pairs = rows.groupBy(one, other).agg(F.count("*").alias("n"), F.sum(value).alias("total")).checkpoint()

    def margins(key: str) -> DataFrame:
        return pairs.groupBy(key).agg((F.sum("n") + 1).alias("weight"), F.sum("total").alias("total"))

    def sent(groups: DataFrame, source: str, target: str, column: str) -> DataFrame:
        """What the groups of ``target`` receive: ``column`` of ``source``, once per shared row."""
        received = F.sum(F.col("n") * F.col(column)).alias("received")
        return pairs.join(groups.select(source, column), source).groupBy(target).agg(received)

    def total_of(product) -> float:
        return state.agg(F.sum(product)).first()[0] or 0.0

    others = margins(other).checkpoint()
    alone = others.select(other, (F.col("total") / F.col("weight")).alias("effect"))
    error = F.col("total") - F.col("received")
    state = margins(one).join(sent(alone, other, one, "effect"), one)
    state = state.select(one, "weight", F.lit(0.0).alias("effect"), error.alias("error"), (error / F.col("weight")).alias("direction")).checkpoint()
    squares = F.col("error") * F.col("error") / F.col("weight")
    size = total_of(squares)
    goal = size * tolerance**2
    while size > goal:
        answer = sent(state, one, other, "direction").join(others, other).select(other, (F.col("received") / F.col("weight")).alias("answer"))
        change = F.col("weight") * F.col("direction") - F.col("received")
        state = state.join(sent(answer, other, one, "answer"), one).withColumn("change", change).drop("received").checkpoint()
        step = size / total_of(F.col("direction") * F.col("change"))
        state = state.withColumns({"effect": F.col("effect") + step * F.col("direction"), "error": F.col("error") - step * F.col("change")})
        left = total_of(squares)
        state = state.withColumn("direction", F.col("error") / F.col("weight") + left / size * F.col("direction")).drop("change")
        size = left

    rest = (F.col("total") - F.col("received")) / F.col("weight")
    return state.select(one, "effect"), others.join(sent(state, one, other, "effect"), other).select(other, rest.alias("effect"))
