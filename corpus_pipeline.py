"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, base_dir) and returns a DataFrame; ``run``
writes it as Parquet on shared storage and hands what it reads back to the
next stage.  All stages but the last return the columns of ``documents``.
Each one handles nulls, empty texts, repeated rows and extra columns as its
operator's module says; an empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm import exact_dedup, kneser_ney, mixing, packing, simhash
from shopfloor.operators.lineage import as_table
from shopfloor.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose perplexity is no higher than that of trusted ones in their language."""
    return kneser_ney.drop_low_quality(docs, read_table(spark, base_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their weights."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = as_table(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
