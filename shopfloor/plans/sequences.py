"""The orders in which buyers move through product categories from session to session."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.lineage import as_table
from shopfloor.operators.versions import current_items
from shopfloor.plans.activity import TRANSACTIONS_BY_BUYER_SESSION_SQL, session_purchases
from shopfloor.plans.sql_common import CURRENT_ITEM_CTE
from shopfloor.sources import tables


def category_sequences(
    spark: SparkSession, base_dir: str, min_support: float = 0.01, gap_hours: float = 24
) -> DataFrame:
    """Category sequences that at least ``min_support`` of all buyers follow over their buying sessions.

    Each category of a sequence comes from a later session than the one before
    it; other sessions may lie between.  Unknown products and products without
    a category add nothing, but their buyers count.
    """
    bought = as_table(
        session_purchases(spark, base_dir, gap_hours).select("PERSON_ID", "SESSION_START", "ITEM_ID").distinct(),
        "session-items",
    )
    least = min_support * bought.select("PERSON_ID").distinct().count()
    items = current_items(tables.items(spark, base_dir)).where(F.col("CATEGORY").isNotNull())
    items = bounded_broadcast(items.select(F.col("ID").alias("ITEM_ID"), "CATEGORY"))
    visits = bought.join(items, "ITEM_ID").select("PERSON_ID", "SESSION_START", "CATEGORY").distinct()
    return frequent_sequences(as_table(visits, "session-categories"), least)


def frequent_sequences(visits: DataFrame, least: float) -> DataFrame:
    """SEQUENCE, LENGTH and BUYERS of all sequences of two or more categories with at least ``least`` buyers.

    ``visits`` holds distinct (PERSON_ID, SESSION_START, CATEGORY).  Sequences
    grow by one category at a time, and only those with enough buyers grow on,
    as no longer one can have more.  For the same reason a longer one is followed
    only when it has enough buyers without its first category too.  Of a buyer's ways to follow a sequence only
    the one that ends first is kept: whatever can come after another can come
    after it too.
    """
    follows = visits.groupBy("PERSON_ID", "CATEGORY").agg(F.min("SESSION_START").alias("ENDS"))
    follows = follows.select("PERSON_ID", F.array("CATEGORY").alias("SEQUENCE"), "ENDS")
    lengths = []
    while True:
        follows = as_table(follows, "followed-sequences")
        counts = follows.groupBy("SEQUENCE").agg(F.count(F.lit(1)).alias("BUYERS"))
        frequent = as_table(counts.where(F.col("BUYERS") >= least), "frequent-sequences")
        lengths.append(frequent)
        if frequent.isEmpty():
            break
        if len(lengths) == 1:  # a category with too few buyers is in no sequence
            visits = visits.join(bounded_broadcast(frequent.select(F.col("SEQUENCE")[0].alias("CATEGORY"))), "CATEGORY")
        longer = follows.join(bounded_broadcast(frequent.select("SEQUENCE")), "SEQUENCE").join(visits, "PERSON_ID")
        longer = longer.where(F.col("SESSION_START") > F.col("ENDS"))
        if len(lengths) > 1:
            without_first = F.array_append(F.slice("SEQUENCE", F.lit(2), F.size("SEQUENCE")), F.col("CATEGORY"))
            rest = bounded_broadcast(frequent.select(F.col("SEQUENCE").alias("REST")))
            longer = longer.join(rest, without_first == F.col("REST"), "left_semi")
        follows = (
            longer.groupBy("PERSON_ID", F.array_append("SEQUENCE", F.col("CATEGORY")).alias("SEQUENCE"))
            .agg(F.min("SESSION_START").alias("ENDS"))
        )
    found = reduce(DataFrame.unionByName, lengths).withColumn("LENGTH", F.size("SEQUENCE"))
    return found.where("LENGTH >= 2").select("SEQUENCE", "LENGTH", "BUYERS")


CATEGORY_SEQUENCES_SQL = f"""
WITH RECURSIVE {CURRENT_ITEM_CTE},
sess AS ({TRANSACTIONS_BY_BUYER_SESSION_SQL}),
v AS (SELECT DISTINCT s.PERSON_ID, s.SESSION_START AS T, i.CATEGORY
      FROM (SELECT ID, PERSON_ID, ITEM_ID, min(FILE_TIME) AS T FROM txn_csv GROUP BY ALL) t
      JOIN sess s ON s.PERSON_ID = t.PERSON_ID AND t.T BETWEEN s.SESSION_START AND s.SESSION_END
      JOIN item_cur i ON i.ID = t.ITEM_ID WHERE i.CATEGORY IS NOT NULL),
f AS (SELECT PERSON_ID, T, [CATEGORY] AS S FROM v
      UNION SELECT v.PERSON_ID, v.T, list_append(f.S, v.CATEGORY) FROM f JOIN v ON v.PERSON_ID = f.PERSON_ID AND v.T > f.T)
SELECT S AS SEQUENCE, len(S)::INTEGER AS LENGTH, count(DISTINCT PERSON_ID)::BIGINT AS BUYERS
FROM f WHERE len(S) >= 2 GROUP BY S
HAVING count(DISTINCT PERSON_ID) >= 0.01::DOUBLE * (SELECT count(DISTINCT PERSON_ID) FROM sess)
"""
