"""Seeded assignment of buyers and products to generated transactions.

Row ``i`` of a generated fact table introduces a new person with
probability 1/5 (row 0 always does) and otherwise picks uniformly among the
people introduced at earlier rows; items work the same way with 1/10, while
the catalogue lasts.  The draw that decides "new or reuse" ignores the pool,
so the pool's size at row ``i`` is just the running count of "new" draws up
to ``i``.  That turns a sequential loop into set operations:

1. every row hashes ``(seed, stream, i)`` for its draws (``hash_draw``),
   so results do not depend on partitioning or retries;
2. the running count is computed in two phases: totals per bucket of
   consecutive rows (an aggregate), a running sum over the bucket totals
   (one row per bucket), and a running sum inside each bucket (a window
   partitioned by bucket).  No window ever spans all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import hash_draw

PERSON_NEW_ONE_IN = 5
ITEM_NEW_ONE_IN = 10
DEFAULT_BUCKET_ROWS = 65_536


def running_count(df: DataFrame, row: str, flag: str, out: str, bucket_rows: int) -> DataFrame:
    """Adds ``out`` = number of rows ``j <= row`` whose ``flag`` is true.

    ``row`` is a dense 0-based BIGINT.  Buckets of ``bucket_rows``
    consecutive rows carry the work: their totals become offsets (one row
    per bucket), and each bucket adds a running sum of its own.  The join
    and the window share one partitioning by bucket.
    """
    bucket = F.floor(F.col(row) / F.lit(bucket_rows)).cast("bigint")
    tagged = df.withColumn("_bucket", bucket).withColumn("_f", F.col(flag).cast("bigint"))
    totals = tagged.groupBy("_bucket").agg(F.sum("_f").alias("_t"))
    # One row per bucket: a window over that small table is cheap.
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_off")
    within = Window.partitionBy("_bucket").orderBy(row).rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.join(offsets, "_bucket")
        .withColumn(out, F.col("_off") + F.sum("_f").over(within))
        .drop("_bucket", "_f", "_off")
    )


def _wants_new(seed: str, stream: str, one_in: int) -> Column:
    return (F.col("ROW_NO") == 0) | (F.pmod(hash_draw(seed, f"{stream}.new", F.col("ROW_NO")), F.lit(one_in)) == 0)


def assign_keys(
    spark: SparkSession,
    size: int,
    seed: str,
    catalogue_size: int,
    partitions: int | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """ROW_NO, PERSON_ORD, PERSON_NEW, ITEM_ORD, ITEM_NEW for ``size`` generated rows.

    ``PERSON_ORD`` and ``ITEM_ORD`` are 0-based entity ordinals: the n-th
    person or item introduced.  Items are capped at ``catalogue_size``.
    """
    if size > 0 and catalogue_size <= 0:
        raise ValueError("the catalogue is empty: no item can be introduced")
    rows = spark.range(0, max(size, 0), numPartitions=partitions).select(
        F.col("id").alias("ROW_NO")
    )
    rows = rows.withColumn("_pw", _wants_new(seed, "person", PERSON_NEW_ONE_IN))
    rows = rows.withColumn("_iw", _wants_new(seed, "item", ITEM_NEW_ONE_IN))
    rows = running_count(rows, "ROW_NO", "_pw", "_pc", bucket_rows)
    rows = running_count(rows, "ROW_NO", "_iw", "_ic", bucket_rows)
    item_new = F.col("_iw") & (F.col("_ic") <= catalogue_size)
    pool = F.least(F.col("_ic"), F.lit(catalogue_size))
    return rows.select(
        "ROW_NO",
        F.when(F.col("_pw"), F.col("_pc") - 1)
        .otherwise(F.pmod(hash_draw(seed, "person.pick", F.col("ROW_NO")), F.col("_pc")))
        .alias("PERSON_ORD"),
        F.col("_pw").alias("PERSON_NEW"),
        F.when(item_new, F.col("_ic") - 1)
        .otherwise(F.pmod(hash_draw(seed, "item.pick", F.col("ROW_NO")), pool))
        .alias("ITEM_ORD"),
        item_new.alias("ITEM_NEW"),
    )
