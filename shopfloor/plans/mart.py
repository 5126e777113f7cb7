"""Daily sales per category, kept up to date while transaction and item files arrive.

Three tables make up the mart:

- ``sold``: a row with CHANGE 1 for each purchase on its day.  When an older
  copy shows that a purchase was made earlier, a row with CHANGE -1 takes it off
  its old day and another puts it on the new one;
- ``sold_items``: category and price of every item, as last applied;
- ``daily_sales``: the totals, a new row for each that changed; the latest counts.

A refresh works out which days it touches and adds up these days only.  Each
table is committed once per refresh, the items last, so a refresh that was
stopped is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null, lenient_float32
from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.lineage import as_table
from shopfloor.operators.versions import PURCHASE_KEY, current_items
from shopfloor.plans.activity import utc_day
from shopfloor.plans.sql_common import CURRENT_ITEM_CTE, lenient_float_sql
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from shopfloor.sources.workspace import fresh_dir

SOLD, ITEMS, SALES = "sold", "sold_items", "daily_sales"
GROUP, TOTALS = ["DAY", "CATEGORY"], ["PURCHASES", "BUYERS", "REVENUE"]


def moved_purchases(rows: DataFrame, sold: DataFrame | None) -> DataFrame:
    """Changes to ``sold`` from new transaction ``rows``: purchases added, or moved to an earlier day."""
    new = rows.groupBy(*PURCHASE_KEY).agg(F.min(utc_day(F.col("FILE_TIME"))).alias("NEW"))
    if sold is None:
        return new.select(*PURCHASE_KEY, F.col("NEW").alias("DAY"), F.lit(1).alias("CHANGE"))
    new = as_table(new, "new-purchases")
    known = sold.join(bounded_broadcast(new.select("ID").distinct()), "ID", "left_semi")
    now = known.groupBy(*PURCHASE_KEY, F.col("DAY").alias("OLD")).agg(F.sum("CHANGE").alias("N")).where("N > 0").drop("N")
    both = new.unionByName(now, allowMissingColumns=True).groupBy(*PURCHASE_KEY).agg(F.min("NEW").alias("NEW"), F.min("OLD").alias("OLD"))
    earlier = both.where("NEW IS NOT NULL AND (OLD IS NULL OR NEW < OLD)")
    steps = F.explode(F.array(F.struct(F.col("NEW").alias("DAY"), F.lit(1).alias("CHANGE")),
                              F.struct(F.col("OLD").alias("DAY"), F.lit(-1).alias("CHANGE")))).alias("STEP")
    return earlier.select(*PURCHASE_KEY, steps).select(*PURCHASE_KEY, "STEP.*").where("DAY IS NOT NULL")


def totals_of(sold: DataFrame, items: DataFrame) -> DataFrame:
    """DAY, CATEGORY and the totals of all purchases in ``sold``."""
    purchases = sold.groupBy(*PURCHASE_KEY, "DAY").agg(F.sum("CHANGE").alias("N")).where("N > 0")
    priced = purchases.join(bounded_broadcast(items.withColumnRenamed("ID", "ITEM_ID")), "ITEM_ID", "left")
    return priced.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("PURCHASES"), F.count_distinct("PERSON_ID").alias("BUYERS"), F.sum("PRICE").alias("REVENUE")
    )


def priced_items(item_rows: DataFrame) -> DataFrame:
    """ID, CATEGORY and PRICE of the current row of every item; a price that is no finite number is NULL."""
    price = lenient_float32(empty_as_null(F.col("PRICE"))).cast("double")
    return current_items(item_rows).select("ID", "CATEGORY", F.when(F.abs(price) < float("inf"), price).alias("PRICE"))


def current_sales(target: FolderTarget) -> DataFrame:
    """One row per day and category with purchases."""
    latest = target.read(SALES).groupBy(*GROUP).agg(F.max_by(F.struct(*TOTALS), "VERSION").alias("T"))
    return latest.select(*GROUP, "T.*").where("PURCHASES > 0")


def refresh_sales(target: FolderTarget, run: str, rows: DataFrame, item_rows: DataFrame) -> None:
    """Apply newly arrived transaction ``rows`` and all ``item_rows`` known by now; a second ``run`` changes nothing."""
    if not target.committed_by(SOLD, run):
        sold = target.read(SOLD).drop("RUN") if target.exists(SOLD) else None
        target.append(SOLD, moved_purchases(rows, sold).withColumn("RUN", F.lit(run)), run=run)
    items = as_table(priced_items(item_rows), "priced-items")
    if not target.committed_by(SALES, run):
        sold = target.read(SOLD)
        days = sold.where(F.col("RUN") == run).select("DAY")
        if target.exists(ITEMS):
            before = target.read(ITEMS)
            changed = items.exceptAll(before).union(before.exceptAll(items)).select(F.col("ID").alias("ITEM_ID")).distinct()
            days = days.union(sold.join(bounded_broadcast(changed), "ITEM_ID", "left_semi").select("DAY"))
        days = bounded_broadcast(days.distinct())
        totals = totals_of(sold.join(days, "DAY", "left_semi"), items)
        version = 0
        if target.exists(SALES):
            version = (target.read(SALES).agg(F.max("VERSION")).first()[0] or 0) + 1
            present = as_table(current_sales(target).join(days, "DAY", "left_semi"), "present-sales")
            gone = present.select(*GROUP).exceptAll(totals.select(*GROUP)).withColumn("PURCHASES", F.lit(0).cast("long"))
            totals = totals.exceptAll(present.select(totals.columns)).unionByName(gone, allowMissingColumns=True)
        target.append(SALES, totals.withColumn("VERSION", F.lit(version)), run=run)
    if not target.committed_by(ITEMS, run):
        target.replace(ITEMS, items, run=run)


def sales_mart_refresh(spark: SparkSession, base_dir: str, root: str | None = None, batches: int = 3) -> DataFrame:
    """Daily sales per category after all files have been applied in ``batches``, in order of arrival."""
    arrivals, item_rows = tables.read_table(spark, base_dir, "txn_arrivals"), tables.items(spark, base_dir)
    target = FolderTarget(spark, root or fresh_dir(spark, "sales-mart"))
    seconds = F.unix_micros("ARRIVED_AT")
    shares = [i / batches for i in range(1, batches)]
    cuts = arrivals.agg(F.percentile_approx(seconds, shares)).first()[0] or []
    after = F.lit(True)
    for i, cut in enumerate([*cuts, None]):
        upto = F.lit(True) if cut is None else seconds <= cut
        seen = item_rows if cut is None else item_rows.where(F.unix_micros("FILE_TIME") <= cut)
        refresh_sales(target, f"batch {i}", arrivals.where(after & upto), seen)
        after = ~upto
    return current_sales(target).withColumn("DAY", F.date_from_unix_date("DAY"))


SALES_MART_SQL = f"""
WITH {CURRENT_ITEM_CTE},
p AS (SELECT ID, PERSON_ID, ITEM_ID, min(FILE_TIME)::DATE AS DAY FROM txn_arrivals GROUP BY ALL),
i AS (SELECT ID AS ITEM_ID, CATEGORY, {lenient_float_sql("NULLIF(PRICE, '')")}::DOUBLE AS PRICE FROM item_cur)
SELECT DAY, CATEGORY, count(*)::BIGINT AS PURCHASES, count(DISTINCT PERSON_ID)::BIGINT AS BUYERS,
       sum(PRICE) FILTER (WHERE isfinite(PRICE)) AS REVENUE
FROM p LEFT JOIN i USING (ITEM_ID) GROUP BY ALL
"""
