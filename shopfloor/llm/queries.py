"""The text operators applied to whole tables, with the parameters used in production.

Every function takes (spark, base_dir), where ``base_dir`` holds one Parquet
table per name (``documents``, ``embeddings``, ``pages``, ``labels``,
``conversations``), and returns the operator's full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm import exact_dedup, html_text, license_scan, mixing, ngram_trie, packing, ring_sharding, simhash, vector_tree
from shopfloor.sources.tables import read_table


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts, the largest id."""
    return exact_dedup.label_copies(read_table(spark, base_dir, "documents"), keep="largest")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents over 40 shards whose row counts differ by at most one."""
    rows = ring_sharding.assign_shards(read_table(spark, base_dir, "documents"), shards=40)
    return rows.select(
        "doc_id",
        (F.col("n_bytes") + 16).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words a mix of all sources takes of every document."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into training sequences of up to 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return html_text.extract_pages(read_table(spark, base_dir, "pages"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others of largest inner product."""
    return vector_tree.nearest_vectors(read_table(spark, base_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log-probability under an n-gram model of the corpus."""
    return ngram_trie.score_documents(read_table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence labels of every document and where the fixed phrases stand."""
    return license_scan.license_labels(read_table(spark, base_dir, "documents"))
