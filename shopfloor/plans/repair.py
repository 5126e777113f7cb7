"""Transaction keys that miss their person or product by case or surrounding spaces only.

Different keys are repaired once, in a table of their own, whatever number of
transactions use them.  Most keys are known as they are, so the transactions
look up only the others there: those that change or stay unknown.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.joins import DEFAULT_BROADCAST_ROWS, hot_key_join
from shopfloor.operators.lineage import as_table
from shopfloor.operators.versions import PURCHASE_KEY, distinct_purchases
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from shopfloor.sources.workspace import fresh_dir


def plain(key: Column) -> Column:
    """``key`` without surrounding spaces and with A to Z in lower case; keys equal in this are alike."""
    return F.translate(F.trim(key), string.ascii_uppercase, string.ascii_lowercase)


def repaired_keys(keys: DataFrame, known: DataFrame) -> DataFrame:
    """OLD, NEW and KNOWN for every different key of ``keys``, a single column like ``known``.

    A key among ``known`` stays.  Another becomes the one known key alike to
    it, or stays when there is none or several.
    """
    alike = known.toDF("K").where("K IS NOT NULL").groupBy(plain(F.col("K")).alias("PLAIN")).agg(F.collect_set("K").alias("IDS"))
    old = keys.toDF("OLD").where("OLD IS NOT NULL").distinct().withColumn("PLAIN", plain(F.col("OLD")))
    exact = F.coalesce(F.array_contains("IDS", F.col("OLD")), F.lit(False))
    single = F.coalesce(F.size("IDS") == 1, F.lit(False))
    new = F.when(~exact & single, F.get("IDS", F.lit(0))).otherwise(F.col("OLD"))
    return old.join(alike, "PLAIN", "left").select("OLD", new.alias("NEW"), (exact | single).alias("KNOWN"))


def with_repaired(rows: DataFrame, odd: DataFrame, column: str) -> DataFrame:
    """``rows`` with NEW_ and KNOWN_ ``column``; ``odd`` holds the keys that change or are unknown.

    A short list of them is broadcast, so the rows stay where they are.
    """
    found = odd.select("OLD", F.col("NEW").alias("_new"), F.col("KNOWN").alias("_known"))
    if odd.count() <= DEFAULT_BROADCAST_ROWS:
        joined = rows.join(F.broadcast(found), F.col(column) == F.col("OLD"), "left").drop("OLD")
    else:
        joined = hot_key_join(rows, found, column, "OLD")
    return joined.select(
        *rows.columns,
        F.coalesce("_new", column).alias(f"NEW_{column}"),
        F.coalesce("_known", F.col(column).isNotNull()).alias(f"KNOWN_{column}"),
    )


def transactions_repair(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every transaction with its keys repaired, and whether both then resolve.

    Writes resolved rows to ``transactions``, the others to
    ``transactions_quarantine``, and each changed key to ``key_repairs``.
    """
    rows = as_table(distinct_purchases(tables.transactions(spark, base_dir)), "purchases")
    target = FolderTarget(spark, root or fresh_dir(spark, "transactions-repair"))
    changed = []
    for column, known in (("PERSON_ID", tables.people(spark, base_dir)), ("ITEM_ID", tables.items(spark, base_dir))):
        keys = as_table(repaired_keys(rows.select(column), known.select("ID")), "repaired-keys")
        changed.append(keys.where("OLD <> NEW").select(F.lit(column).alias("COLUMN_NAME"), "OLD", "NEW"))
        odd = keys.where("OLD <> NEW OR NOT KNOWN")
        rows = with_repaired(rows, odd, column)
    resolved = (F.col("KNOWN_PERSON_ID") & F.col("KNOWN_ITEM_ID")).alias("RESOLVED")
    repaired = rows.select("ID", F.col("NEW_PERSON_ID").alias("PERSON_ID"), F.col("NEW_ITEM_ID").alias("ITEM_ID"), resolved)
    repaired = as_table(repaired.distinct(), "repaired-transactions")
    target.replace("transactions", repaired.where("RESOLVED").select(*PURCHASE_KEY))
    target.replace("transactions_quarantine", repaired.where("NOT RESOLVED").select(*PURCHASE_KEY))
    target.replace("key_repairs", changed[0].union(changed[1]))
    return repaired


def _repaired_sql(column: str, table: str) -> str:
    return f"""SELECT t.K, CASE WHEN t.K IN (SELECT ID FROM {table}) OR count(DISTINCT d.ID) <> 1 THEN t.K ELSE min(d.ID) END AS N
      FROM (SELECT DISTINCT {column} AS K FROM txn_csv) t LEFT JOIN {table} d ON lower(trim(d.ID, ' ')) = lower(trim(t.K, ' ')) GROUP BY t.K"""


TRANSACTIONS_REPAIR_SQL = f"""
WITH p AS ({_repaired_sql("PERSON_ID", "person_csv")}), i AS ({_repaired_sql("ITEM_ID", "item_csv")})
SELECT DISTINCT t.ID, p.N AS PERSON_ID, i.N AS ITEM_ID,
       coalesce(p.N IN (SELECT ID FROM person_csv) AND i.N IN (SELECT ID FROM item_csv), false) AS RESOLVED
FROM txn_csv t LEFT JOIN p ON p.K = t.PERSON_ID LEFT JOIN i ON i.K = t.ITEM_ID
"""
