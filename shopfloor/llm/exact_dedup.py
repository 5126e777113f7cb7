"""Exact duplicates: texts grouped by a 128-bit content hash and compared byte by byte.

Two texts are copies when they are identical after lower-casing A-Z.  Rows
are grouped by the hash of the text *and* the text itself, so a hash
collision never merges different texts.  Spark combines copies in each map
task first: a text repeated in a third of all rows is shipped once per task.

Defined cases: a null text counts as empty, so null and empty texts are
copies of each other.  A null id ranks after every other id and stays only
in a group without ids.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import folded


def label_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of ``docs``: the id that stays of its group, and the group's size.

    ``keep`` is 'smallest' or 'largest'.  Columns: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` (of the lower-cased text).  Rows
    find their group again by both hashes, so no text is shipped a second
    time; the groups themselves come from comparing whole texts.  Of rows that
    share id and text, one at most has ``kept`` true.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_col).alias("doc_id"), folded(F.col(text_col)).alias("body"))
    hashes = (content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256"))
    groups = (
        texts.groupBy(content_hash(F.col("body")).alias("hash"), "body")
        .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(*hashes, "keep_id", "group_size")
    )
    rows = texts.select("doc_id", *hashes).join(groups, ["hash", "text_sha256"])
    times = rows.groupBy("hash", "text_sha256", "doc_id", "keep_id", "group_size").agg(F.count(F.lit(1)).cast("int").alias("times"))
    return times.select("*", F.explode(F.sequence(F.lit(1), "times")).alias("time")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("time") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """``docs`` with one whole row left of each group of copies, all columns as they were.

    Of rows that share id and text, exactly one stays.
    """
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    missing_last = F.col("row")[id_col].isNull() if keep == "smallest" else F.col("row")[id_col].isNotNull()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    body = folded(F.col("row")[text_col])
    return (
        rows.groupBy(content_hash(body).alias("hash"), body.alias("body"))
        .agg(pick("row", F.struct(missing_last, F.col("row")[id_col])).alias("row"))
        .select("row.*")
    )
