"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir), works on all documents that the
stage before it kept, and hands on the columns of ``docs``; the last returns
where each piece of each document lies in the packed sequences.  A stage's
result must be written before the next stage is called, which removes the
tables that served it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.language_id import keep_identified
from paddock.llm.near_duplicates import keep_one_of_each
from paddock.llm.packing import pack_documents
from paddock.llm.quality_rules import keep_good
from paddock.llm.staging import staged, step, table


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    with step(spark):
        return keep_good(docs)


def language_id(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    with step(spark):
        return keep_identified(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    with step(spark):
        return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    with step(spark):
        return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table, each result written and read again."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
