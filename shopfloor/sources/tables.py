"""Readers for the Parquet tables a job runs over.

Each table lives at ``<base_dir>/<name>.parquet``.  The readers only name
columns; Catalyst prunes the scan to the columns a plan uses and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data set directory."""
    return spark.read.parquet(table_path(base_dir, name))


def transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the ``transaction/`` CSV directory, with file name and time."""
    return read_table(spark, base_dir, "txn_csv")


def people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the ``person/`` CSV directory, with file name and time."""
    return read_table(spark, base_dir, "person_csv")


def items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the ``item/`` CSV directory, with file name and time."""
    return read_table(spark, base_dir, "item_csv")


def person_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored responses of the person feed."""
    return read_table(spark, base_dir, "person_pages")


def product_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored product catalogue."""
    return read_table(spark, base_dir, "product_feed")


def run_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person-feed responses of generator runs, which a strict ingest takes."""
    return read_table(spark, base_dir, "run_pages")


def run_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue products of generator runs, which a strict ingest takes."""
    return read_table(spark, base_dir, "run_products")


def landing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text lines of landed CSV drops."""
    return read_table(spark, base_dir, "landing_lines")


def person_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full exports of the person directory, told apart by their time."""
    return read_table(spark, base_dir, "person_exports")


def quoted_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw text lines of CSV files with quoted fields."""
    return read_table(spark, base_dir, "quoted_lines")
