"""Quality rules with adaptive thresholds.

A document fails the base rules when it has fewer than 20 words or when more
than 30 % of its words lie in eight-word passages that it repeats.  The
remaining rules have no fixed cutoff: each compares a ratio (symbols, capitals,
repeated lines, ...) with a fence around what is usual for the document's
language and source.  The fences come from mergeable quantile sketches, one per
(language, source).  The fewer documents a group has, the more its fence leans
on that of its language, and a rare language's on that of the corpus.  The length
of words says nothing across languages: there a rare language's own fence stands
wider instead.

Everything is built-in Spark SQL; no Python runs on the executors.

Defined results: a null text counts as empty and fails the base rules; null
languages and sources form groups of their own; repeated rows are judged one
by one; an empty table gives an empty result; input columns of any name are
carried through untouched, in a struct, and never clash with measures.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.staging import staged, table

SPACES = " \\t-\\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Fence:
    """Reject documents whose ``ratio`` lies above q75 + reach * max(q75 - q25, least_spread)."""

    ratio: str
    reach: float
    least_spread: float
    across_languages: bool = True


#: Ratios in which junk stands far above ordinary text of the same origin.
FENCES = (
    Fence("symbol_ratio", 4.0, 0.01),
    Fence("capital_ratio", 4.0, 0.03),
    Fence("dup_line_ratio", 4.0, 0.15),
    Fence("repeat_ratio", 4.0, 0.04),
    Fence("word_length", 4.0, 0.8, across_languages=False),
)


def _passages(words: Column) -> Column:
    """A 64-bit hash for each run of WINDOW words; null with fewer words."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW))))


def _steps(values: Column, join) -> Column:
    """``join`` applied to each value and the one after it."""
    less = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, 1, less), F.slice(values, 2, less), join)


def measured(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Word, symbol and repetition measures of each text, beside ``row``, a struct of the ``carry`` columns."""
    frame = docs.select(
        F.struct(*[docs[c] for c in carry]).alias("row"),
        docs["lang"].alias("lang"),
        docs["source"].alias("source"),
        F.coalesce(docs["text"], F.lit("")).alias("body"),
    )
    frame = frame.withColumns(
        {
            "words": F.array_remove(F.split("body", f"[{SPACES}]+"), ""),
            "lines": F.filter(F.split("body", "\n"), lambda x: x.rlike(f"[^{SPACES}]")),
        }
    ).withColumn("passages", _passages(F.col("words")))
    frame = frame.withColumn(
        # passages in hash order, with their places, where any occurs twice
        "ordered",
        F.when(
            F.size(F.array_distinct("passages")) < F.size("passages"),
            F.sort_array(F.transform("passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).withColumn(
        "twins",
        F.sort_array(
            F.array_distinct(
                F.flatten(
                    F.filter(
                        _steps(F.col("ordered"), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))),
                        lambda pair: pair.isNotNull(),
                    )
                )
            )
        ),
    )
    covered = F.aggregate(
        _steps(F.col("twins"), lambda a, b: F.least(b - a, F.lit(WINDOW))), F.lit(WINDOW), lambda total, x: total + x
    )
    characters = F.length(F.array_join("words", ""))
    return frame.select(
        "row",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        characters.cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.length(F.regexp_replace("body", "\\P{Lu}+", "")).alias("n_capitals"),
    )


def _with_ratios(frame: DataFrame) -> DataFrame:
    """The ratios the fences judge (null without words), and the base rules."""
    per = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return frame.withColumns(
        {
            "symbol_ratio": per("n_symbols", "word_chars"),
            "capital_ratio": per("n_capitals", "word_chars"),
            "dup_line_ratio": per("n_dup_lines", "n_lines"),
            "repeat_ratio": per("n_repeat_words", "n_words"),
            "word_length": per("word_chars", "n_words"),
            "base_failed": (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")),
        }
    )


def _limits(sketch: str, fence: Fence, widened: Column | float = 1.0) -> Column:
    """The fence that a sketch of its ratio gives, at ``widened`` times its usual distance."""
    at = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))
    return at[1] + F.greatest(at[1] - at[0], F.lit(fence.least_spread)) * fence.reach * widened


def thresholds(frame: DataFrame, fences: tuple[Fence, ...], least_rows: int, sketch_size: int) -> DataFrame:
    """One row of upper limits per (lang, source).

    A group of n < ``least_rows`` usable documents has a say of n / least_rows in its limits.
    """
    sketches = staged(
        frame.groupBy("lang", "source").agg(
            F.count(F.when(~F.col("base_failed"), 1)).alias("n"),
            *[
                F.kll_sketch_agg_double(F.when(~F.col("base_failed"), F.col(f.ratio)), F.lit(sketch_size)).alias(f.ratio)
                for f in fences
            ],
        ),
        "quality-sketches",
    )
    filled = sketches.where("n > 0")
    merged = [F.kll_merge_agg_double(f.ratio).alias(f.ratio) for f in fences]
    say = F.least(F.col("n") / least_rows, F.lit(1.0))
    blended = lambda own, above, weight: weight * own + (1 - weight) * above
    corpus = filled.agg(F.sum("n").alias("n"), *merged).where("n > 0").select(*[_limits(f.ratio, f).alias(f.ratio) for f in fences]).first()
    last = lambda f: F.lit(corpus[f.ratio] if corpus else None).cast("double")
    in_lang = lambda f: blended(_limits(f.ratio, f), last(f), say) if f.across_languages else _limits(f.ratio, f, 1 / say)
    by_lang = (
        filled.groupBy("lang")
        .agg(F.sum("n").alias("n"), *merged)
        .select(F.col("lang").alias("of_lang"), *[in_lang(f).alias(f"lang_{f.ratio}") for f in fences])
    )
    by_source = filled.select(
        F.col("lang").alias("its_lang"),
        F.col("source").alias("its_source"),
        say.alias("say"),
        *[_limits(f.ratio, f).alias(f"source_{f.ratio}") for f in fences],
    )
    keys = sketches.select("lang", "source")
    joined = keys.join(by_lang, keys["lang"].eqNullSafe(by_lang["of_lang"]), "left").join(
        by_source,
        keys["lang"].eqNullSafe(by_source["its_lang"]) & keys["source"].eqNullSafe(by_source["its_source"]),
        "left",
    )
    limit = lambda f: blended(F.col(f"source_{f.ratio}"), F.col(f"lang_{f.ratio}"), F.col("say"))
    return joined.select(
        keys["lang"].alias("limit_lang"),
        keys["source"].alias("limit_source"),
        *[F.coalesce(limit(f), f"lang_{f.ratio}", last(f)).alias(f"max_{f.ratio}") for f in fences],
    )


def judged(
    docs: DataFrame,
    carry: list[str],
    fences: tuple[Fence, ...] = FENCES,
    least_rows: int = 300,
    sketch_size: int = 4096,
) -> DataFrame:
    """``row`` (the carried columns), the measures, ``base_failed`` and ``kept`` for every document.

    The measures are computed once and staged; the thresholds, one row per
    (language, source), are joined back by those keys.
    """
    frame = _with_ratios(staged(measured(docs, carry), "quality-measures", compression="zstd"))
    limits = staged(thresholds(frame, fences, least_rows, sketch_size), "quality-thresholds")
    within = F.lit(True)
    for f in fences:
        within = within & F.coalesce(F.col(f.ratio) <= F.col(f"max_{f.ratio}"), F.lit(True))
    return frame.join(
        limits,
        frame["lang"].eqNullSafe(limits["limit_lang"]) & frame["source"].eqNullSafe(limits["limit_source"]),
        "left",
    ).select("row", *MEASURES, "base_failed", (~F.col("base_failed") & within).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return judged(docs, docs.columns).where("kept").select("row.*")


def document_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judged(table(spark, source_dir, "documents"), ["doc_id"]).select("row.doc_id", *MEASURES, "base_failed", "kept")
