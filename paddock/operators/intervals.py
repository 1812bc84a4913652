"""Rows that hold over a range of positions, looked up by position.

A range is covered by few aligned blocks (at most two per power of two), and a
position lies in one block per power of two.  Joining on blocks finds what holds
at a position without spelling out every position of every range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Positions run from 0 to 2**LEVELS - 1.
LEVELS = 16


def _shifted(value: Column, level: Column) -> Column:
    return F.call_function("shiftright", value, level)


def covering_blocks(start: Column, end: Column | None = None) -> Column:
    """Blocks (level, block) that together cover the positions from ``start`` up to but not including ``end``.

    A NULL ``end`` means that the range never ends.
    """
    start = start.cast("int")
    end = F.coalesce(end, F.lit(1 << LEVELS)).cast("int")

    def of_level(level: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1), level)
        first, last = _shifted(start + size - 1, level), _shifted(end, level)
        odd = lambda value: (value % 2 == 1) & (first < last)
        chosen = F.array(F.when(odd(first), first), F.when(odd(last), last - 1))
        return F.transform(F.array_compact(chosen), lambda block: F.struct(level.alias("level"), block.alias("block")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), of_level))


def blocks_at(position: Column) -> Column:
    """The blocks (level, block) that hold a position."""
    at = lambda level: F.struct(level.alias("level"), _shifted(position.cast("int"), level).alias("block"))
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at)
