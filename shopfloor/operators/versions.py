"""Distinct purchases and the current version of each dimension row.

The CSV directories are append-only: reruns copy whole files and later files
restate people and items.  A row's current version is the one from the latest
file, with deterministic tie-breaks, so every job sees the same dimension.

Choosing the latest version is a ``max`` over a struct whose fields are the
ordering columns followed by the payload.  That is an ordinary aggregate, so
Spark combines it map-side before the shuffle: a key repeated in thousands of
files costs one partial row per task, not one task holding the whole group.
Struct ordering compares field by field with NULL lowest, which is exactly the
tie-break rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null, lenient_float32, lenient_int, name_token

PURCHASE_KEY = ["ID", "PERSON_ID", "ITEM_ID"]
PERSON_VERSION_ORDER = ["FILE_TIME", "SRC_FILE", "AGE", "NAME", "TITLE", "GENDER"]
ITEM_VERSION_ORDER = ["FILE_TIME", "SRC_FILE", "PRICE", "CATEGORY"]


def distinct_purchases(txn: DataFrame) -> DataFrame:
    """Distinct (ID, PERSON_ID, ITEM_ID) rows; keys compare exactly."""
    return txn.select(*PURCHASE_KEY).distinct()


def latest_version(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``, NULL lowest."""
    latest = F.max(F.struct(*[F.col(c) for c in order])).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[f"_latest.{c}" for c in order])


def current_people(person_csv: DataFrame) -> DataFrame:
    """Raw current person rows: ID plus the version columns, as written."""
    return latest_version(person_csv, "ID", PERSON_VERSION_ORDER)


def current_items(item_csv: DataFrame) -> DataFrame:
    """Raw current item rows: ID plus the version columns, as written."""
    return latest_version(item_csv, "ID", ITEM_VERSION_ORDER)


def person_load_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The people table's columns: empty fields NULL, NAME split, AGE cast.

    ``keep`` names further columns to carry through unchanged.
    """
    s = {c: empty_as_null(c) for c in ["ID", "TITLE", "NAME", "AGE", "GENDER"]}
    return df.select(
        s["ID"].alias("ID"),
        s["TITLE"].alias("TITLE"),
        s["NAME"].alias("NAME"),
        lenient_int(s["AGE"]).alias("AGE"),
        s["GENDER"].alias("GENDER"),
        name_token(s["NAME"], 0).alias("FIRST_NAME"),
        name_token(s["NAME"], 1).alias("LAST_NAME"),
        *keep,
    )


def item_load_columns(df: DataFrame) -> DataFrame:
    """The items table's columns: empty fields NULL, PRICE a 32-bit float."""
    return df.select(
        empty_as_null("ID").alias("ID"),
        lenient_float32(empty_as_null("PRICE")).alias("PRICE"),
        empty_as_null("CATEGORY").alias("CATEGORY"),
    )


def transaction_load_columns(df: DataFrame) -> DataFrame:
    """The transactions table's columns: values unchanged, empty fields NULL."""
    return df.select(*[empty_as_null(c).alias(c) for c in PURCHASE_KEY])
