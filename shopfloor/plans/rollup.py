"""Distinct buyers over any range of days, from stored summaries.

A summary is a HyperLogLog sketch of the buyers of one product on one UTC day.
Sketches merge without loss, so a range of days is answered from the summaries
alone, and new transaction files only add summaries of their own rows.  A
sketch of few buyers is a short exact list; it grows to at most 16 KB.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.lineage import as_table
from shopfloor.plans.activity import utc_day
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from shopfloor.sources.workspace import fresh_dir

SUMMARIES = "buyer_summaries"
# 2**14 registers: a standard error of 0.8%, so that 5% is six of them away.
SKETCH_BITS = 14


def summarise(txn: DataFrame) -> DataFrame:
    """One sketch of the buyers per product and day of FILE_TIME; rows without a product are left out."""
    known = txn.where(F.col("ITEM_ID").isNotNull())
    return known.groupBy("ITEM_ID", F.date_from_unix_date(utc_day(F.col("FILE_TIME"))).alias("DAY")).agg(
        F.hll_sketch_agg("PERSON_ID", SKETCH_BITS).alias("BUYERS")
    )


def add_transactions(target: FolderTarget, txn: DataFrame, run: str) -> bool:
    """Add the summaries of new rows to the table; False when ``run`` has done so before.

    Rows loaded earlier are not read.  Rows that come twice change no estimate.
    """
    if target.committed_by(SUMMARIES, run):
        return False
    target.append(SUMMARIES, summarise(txn), run=run)
    return True


def compact(target: FolderTarget) -> None:
    """Merge the summaries of all runs into one per product and day."""
    merged = target.read(SUMMARIES).groupBy("ITEM_ID", "DAY").agg(F.hll_union_agg("BUYERS").alias("BUYERS"))
    target.replace(SUMMARIES, as_table(merged, "buyer-summaries"), run="compact")


def buyers_between(target: FolderTarget, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct buyers per product from ``first`` to ``last``, both included."""
    days = target.read(SUMMARIES).where(F.col("DAY").between(first, last))
    return days.groupBy("ITEM_ID").agg(F.hll_sketch_estimate(F.hll_union_agg("BUYERS")).alias("BUYERS"))


def trailing_buyers(target: FolderTarget, days: int = 7) -> DataFrame:
    """Per product and day with rows, its estimated distinct buyers over that day and the ones before, ``days`` in all.

    A summary counts towards each of the next days; days without rows drop out.
    """
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("AHEAD")
    spread = target.read(SUMMARIES).select("ITEM_ID", "DAY", "BUYERS", ahead)
    counted = spread.groupBy("ITEM_ID", F.date_add("DAY", F.col("AHEAD")).alias("DAY")).agg(
        F.min("AHEAD").alias("NEAREST"), F.hll_sketch_estimate(F.hll_union_agg("BUYERS")).alias("BUYERS")
    )
    return counted.where("NEAREST = 0").select("ITEM_ID", "DAY", "BUYERS")


def buyer_sketch_rollup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Buyers of each product over seven days, from summaries written under ``root``."""
    target = FolderTarget(spark, root or fresh_dir(spark, "buyer-rollup"))
    add_transactions(target, tables.transactions(spark, base_dir), run="txn_csv")
    return trailing_buyers(target).withColumnRenamed("BUYERS", "BUYERS_7D")


EXACT_TRAILING_BUYERS_SQL = """
WITH d AS (SELECT DISTINCT ITEM_ID, timezone('UTC', FILE_TIME)::DATE AS DAY, PERSON_ID FROM txn_csv WHERE ITEM_ID IS NOT NULL)
SELECT a.ITEM_ID, a.DAY, count(DISTINCT b.PERSON_ID)::BIGINT AS BUYERS_7D
FROM (SELECT DISTINCT ITEM_ID, DAY FROM d) a JOIN d b ON a.ITEM_ID = b.ITEM_ID AND b.DAY BETWEEN a.DAY - 6 AND a.DAY
GROUP BY ALL
"""
