"""From one full export of the people to the next by their differences.

Both exports go through a single aggregation by ID, in which every task first
reduces its own rows; nothing is joined.  Applying the differences copies the
unchanged rows as they are and never sorts or shuffles them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null
from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.lineage import as_table
from shopfloor.sources import tables
from shopfloor.sources.csv import PERSON_CSV_COLUMNS
from shopfloor.sources.targets import FolderTarget, TableTarget
from shopfloor.sources.workspace import fresh_dir

PEOPLE = "people"
# Of several rows with one ID in an export the greatest counts, compared in this order, NULL lowest.
ROW_ORDER = ["AGE", "NAME", "TITLE", "GENDER"]


def _row() -> Column:
    return F.struct(*[empty_as_null(c).alias(c) for c in ROW_ORDER])


def people_in(export: DataFrame) -> DataFrame:
    """One row per person of an export, empty fields NULL."""
    return export.groupBy("ID").agg(F.max(_row()).alias("P")).select("ID", *[f"P.{c}" for c in PERSON_CSV_COLUMNS[1:]])


def latest_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of the latest export and of the one before it."""
    time = F.col("EXPORTED_AT")
    new = exports.agg(F.max(time)).first()[0]
    old = exports.where(time < F.lit(new)).agg(F.max(time)).first()[0] if new else None
    return exports.where(time == F.lit(new)), exports.where(time == F.lit(old))


def export_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """ID, CHANGE ('added', 'changed', 'removed') and the fields of every person who differs.

    A removed person has the fields of the old export.  Row order and repeated
    lines change nothing.
    """
    rows = new.select("ID", _row().alias("NEW")).unionByName(old.select("ID", _row().alias("OLD")), allowMissingColumns=True)
    both = rows.groupBy("ID").agg(F.max("NEW").alias("NEW"), F.max("OLD").alias("OLD"))
    change = (
        F.when(F.col("OLD").isNull(), "added")
        .when(F.col("NEW").isNull(), "removed")
        .when(~F.col("NEW").eqNullSafe(F.col("OLD")), "changed")
    )
    shown = both.select("ID", change.alias("CHANGE"), F.coalesce("NEW", "OLD").alias("P")).where("CHANGE IS NOT NULL")
    return shown.select("ID", "CHANGE", *[f"P.{c}" for c in PERSON_CSV_COLUMNS[1:]])


def apply_changes(target: TableTarget, name: str, changes: DataFrame) -> None:
    """Bring table ``name`` forward by ``changes``; rows of other people stay as they are."""
    people = target.read(name)
    kept = people.join(bounded_broadcast(changes.select("ID")), "ID", "left_anti")
    updated = kept.unionByName(changes.where("CHANGE <> 'removed'").select(*people.columns))
    # A folder target writes beside the version it reads; others may drop the table first.
    target.replace(name, updated if isinstance(target, FolderTarget) else as_table(updated, "updated-people"))


def directory_change_feed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The people who differ between the two latest exports, applied to a table that holds the older one."""
    new, old = latest_exports(tables.person_exports(spark, base_dir))
    target = FolderTarget(spark, root or fresh_dir(spark, "people-exports"))
    target.replace(PEOPLE, people_in(old))
    changes = as_table(export_changes(new, old), "people-changes")
    apply_changes(target, PEOPLE, changes)
    return changes


DIRECTORY_CHANGE_FEED_SQL = """
WITH v AS (SELECT ID, EXPORTED_AT, nullif(TITLE, '') AS TITLE, nullif(NAME, '') AS NAME, nullif(AGE, '') AS AGE,
                  nullif(GENDER, '') AS GENDER, dense_rank() OVER (ORDER BY EXPORTED_AT DESC) AS k FROM person_exports),
p AS (SELECT * FROM v WHERE k <= 2 QUALIFY row_number() OVER (PARTITION BY ID, k ORDER BY AGE DESC NULLS LAST,
        NAME DESC NULLS LAST, TITLE DESC NULLS LAST, GENDER DESC NULLS LAST) = 1)
SELECT coalesce(n.ID, o.ID) AS ID,
       CASE WHEN o.ID IS NULL THEN 'added' WHEN n.ID IS NULL THEN 'removed' ELSE 'changed' END AS CHANGE,
       CASE WHEN n.ID IS NULL THEN o.TITLE ELSE n.TITLE END AS TITLE, CASE WHEN n.ID IS NULL THEN o.NAME ELSE n.NAME END AS NAME,
       CASE WHEN n.ID IS NULL THEN o.AGE ELSE n.AGE END AS AGE, CASE WHEN n.ID IS NULL THEN o.GENDER ELSE n.GENDER END AS GENDER
FROM (SELECT * FROM p WHERE k = 1) n FULL JOIN (SELECT * FROM p WHERE k = 2) o ON n.ID = o.ID
WHERE n.ID IS NULL OR o.ID IS NULL
   OR (n.TITLE, n.NAME, n.AGE, n.GENDER) IS DISTINCT FROM (o.TITLE, o.NAME, o.AGE, o.GENDER)
"""
