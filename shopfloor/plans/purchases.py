"""Purchase reports over the transaction, person and item CSV rows.

A purchase is a distinct (ID, PERSON_ID, ITEM_ID) row: repeated lines and
copied files count once.  Dimensions are the current versions of people and
items (see ``shopfloor.operators.versions``).

Plans aggregate before they join wherever the report allows it.  Purchases
collapse to counts per item, or per (buyer, item), before meeting the item
catalogue, and to counts per (buyer, category) before meeting the people, so
a product bought by a tenth of all rows or a buyer holding a third of them
never lands in one join task.  The catalogue is broadcast only after its row
count is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null, lenient_float32, normalise_gender
from shopfloor.operators.joins import bounded_broadcast, hot_key_join
from shopfloor.operators.lineage import as_table
from shopfloor.operators.versions import (
    current_items,
    current_people,
    distinct_purchases,
    item_load_columns,
    person_load_columns,
)
from shopfloor.plans.sql_common import (
    CURRENT_ITEM_CTE,
    CURRENT_PERSON_CTE,
    ITEMS_LOAD_COLUMNS,
    PEOPLE_LOAD_COLUMNS,
    PURCHASES_CTE,
    lenient_float_sql,
    lenient_int_sql,
    normalise_gender_sql,
)
from shopfloor.sources import tables


def _purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_purchases(tables.transactions(spark, base_dir))


def _item_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current CATEGORY (as written) and raw PRICE of every item ID."""
    cur = current_items(tables.items(spark, base_dir))
    return bounded_broadcast(cur.select(F.col("ID").alias("ITEM_ID"), "CATEGORY", "PRICE"))


def _purchases_by_buyer_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase counts per (PERSON_ID, ITEM_ID), nulls kept as their own keys."""
    return (
        _purchases(spark, base_dir)
        .groupBy("PERSON_ID", "ITEM_ID")
        .agg(F.count(F.lit(1)).alias("N"))
    )


# ---------------------------------------------------------------- enrichment


def transactions_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with its buyer's and product's current attributes.

    One row per purchase; a key that matches nothing leaves the attributes
    NULL.  The buyer join salts hot buyers; the item side is the bounded
    catalogue and is broadcast after a size check.
    """
    txn = tables.transactions(spark, base_dir)
    purchases = distinct_purchases(txn)
    people = person_load_columns(current_people(tables.people(spark, base_dir))).select(
        F.col("ID").alias("P_ID"), "TITLE", "FIRST_NAME", "LAST_NAME", "AGE", "GENDER"
    )
    items = bounded_broadcast(
        item_load_columns(current_items(tables.items(spark, base_dir))).select(
            F.col("ID").alias("I_ID"), "PRICE", "CATEGORY"
        )
    )
    with_people = hot_key_join(purchases, people, "PERSON_ID", "P_ID", how="left", key_source=txn)
    joined = with_people.join(items, with_people["ITEM_ID"] == items["I_ID"], "left")
    return joined.select(
        "ID", "PERSON_ID", "ITEM_ID", "TITLE", "FIRST_NAME", "LAST_NAME", "AGE", "GENDER",
        "PRICE", "CATEGORY",
    )


TRANSACTIONS_ENRICHED_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_PERSON_CTE}, {CURRENT_ITEM_CTE},
p AS (SELECT {PEOPLE_LOAD_COLUMNS} FROM person_cur),
i AS (SELECT {ITEMS_LOAD_COLUMNS} FROM item_cur)
SELECT t.ID, t.PERSON_ID, t.ITEM_ID, p.TITLE, p.FIRST_NAME, p.LAST_NAME, p.AGE, p.GENDER,
       i.PRICE, i.CATEGORY
FROM purchases t LEFT JOIN p ON t.PERSON_ID = p.ID LEFT JOIN i ON t.ITEM_ID = i.ID
"""


# ---------------------------------------------------------------- per key counts


def purchases_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and distinct products per buyer, and whether the buyer is known."""
    per = (
        _purchases(spark, base_dir)
        .where(F.col("PERSON_ID").isNotNull())
        .groupBy("PERSON_ID")
        .agg(F.count(F.lit(1)).alias("PURCHASES"), F.count_distinct("ITEM_ID").alias("ITEMS"))
    )
    known = tables.people(spark, base_dir).select(F.col("ID").alias("PERSON_ID")).distinct()
    known = known.withColumn("K", F.lit(True))
    return per.join(known, "PERSON_ID", "left").select(
        "PERSON_ID", "PURCHASES", "ITEMS", F.coalesce("K", F.lit(False)).alias("KNOWN")
    )


PURCHASES_PER_PERSON_SQL = f"""
WITH {PURCHASES_CTE}
SELECT PERSON_ID, count(*)::BIGINT AS PURCHASES, count(DISTINCT ITEM_ID)::BIGINT AS ITEMS,
       PERSON_ID IN (SELECT ID FROM person_csv) AS KNOWN
FROM purchases WHERE PERSON_ID IS NOT NULL GROUP BY PERSON_ID
"""


def purchases_per_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and distinct buyers per product, and whether the product is known."""
    per = (
        _purchases(spark, base_dir)
        .where(F.col("ITEM_ID").isNotNull())
        .groupBy("ITEM_ID")
        .agg(F.count(F.lit(1)).alias("PURCHASES"), F.count_distinct("PERSON_ID").alias("BUYERS"))
    )
    known = tables.items(spark, base_dir).select(F.col("ID").alias("ITEM_ID")).distinct()
    known = bounded_broadcast(known.withColumn("K", F.lit(True)))
    return per.join(known, "ITEM_ID", "left").select(
        "ITEM_ID", "PURCHASES", "BUYERS", F.coalesce("K", F.lit(False)).alias("KNOWN")
    )


PURCHASES_PER_ITEM_SQL = f"""
WITH {PURCHASES_CTE}
SELECT ITEM_ID, count(*)::BIGINT AS PURCHASES, count(DISTINCT PERSON_ID)::BIGINT AS BUYERS,
       ITEM_ID IN (SELECT ID FROM item_csv) AS KNOWN
FROM purchases WHERE ITEM_ID IS NOT NULL GROUP BY ITEM_ID
"""


def _by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchase counts per (PERSON_ID, ITEM_ID, CATEGORY) for purchases of known items."""
    counts = _purchases_by_buyer_item(spark, base_dir)
    cats = _item_categories(spark, base_dir)
    return counts.join(cats, "ITEM_ID", "inner")


def _by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """PURCHASES and CATEGORY of every known item that was bought."""
    counts = _purchases(spark, base_dir).groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("PURCHASES"))
    return counts.join(_item_categories(spark, base_dir), "ITEM_ID", "inner")


def purchases_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, distinct products and distinct buyers per product category."""
    return (
        _by_category(spark, base_dir)
        .groupBy("CATEGORY")
        .agg(
            F.sum("N").alias("PURCHASES"),
            F.count_distinct("ITEM_ID").alias("ITEMS"),
            F.count_distinct("PERSON_ID").alias("BUYERS"),
        )
    )


PURCHASES_PER_CATEGORY_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_ITEM_CTE}
SELECT i.CATEGORY, count(*)::BIGINT AS PURCHASES, count(DISTINCT t.ITEM_ID)::BIGINT AS ITEMS,
       count(DISTINCT t.PERSON_ID)::BIGINT AS BUYERS
FROM purchases t JOIN item_cur i ON t.ITEM_ID = i.ID GROUP BY i.CATEGORY
"""


def _ranked_top(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with most PURCHASES, ties by ``key``; RANK 1..n.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of at most
    ``n`` rows per partition, so no task sees the whole key set.
    """
    top = df.orderBy(F.col("PURCHASES").desc(), F.col(key).asc()).limit(n)
    w = Window.orderBy(F.col("PURCHASES").desc(), F.col(key).asc())
    return top.withColumn("RANK", F.row_number().over(w))


def top_items(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most purchased products."""
    per = (
        _purchases(spark, base_dir)
        .where(F.col("ITEM_ID").isNotNull())
        .groupBy("ITEM_ID")
        .agg(F.count(F.lit(1)).alias("PURCHASES"))
    )
    return _ranked_top(per, "ITEM_ID", n).select("RANK", "ITEM_ID", "PURCHASES")


TOP_ITEMS_SQL = f"""
WITH {PURCHASES_CTE},
c AS (SELECT ITEM_ID, count(*)::BIGINT AS PURCHASES FROM purchases WHERE ITEM_ID IS NOT NULL GROUP BY ITEM_ID)
SELECT * FROM (SELECT row_number() OVER (ORDER BY PURCHASES DESC, ITEM_ID)::INTEGER AS RANK, ITEM_ID, PURCHASES FROM c)
WHERE RANK <= 10
"""


def top_buyers(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` buyers with most purchases, with their distinct products."""
    per = (
        _purchases(spark, base_dir)
        .where(F.col("PERSON_ID").isNotNull())
        .groupBy("PERSON_ID")
        .agg(F.count(F.lit(1)).alias("PURCHASES"), F.count_distinct("ITEM_ID").alias("ITEMS"))
    )
    return _ranked_top(per, "PERSON_ID", n).select("RANK", "PERSON_ID", "PURCHASES", "ITEMS")


TOP_BUYERS_SQL = f"""
WITH {PURCHASES_CTE},
c AS (SELECT PERSON_ID, count(*)::BIGINT AS PURCHASES, count(DISTINCT ITEM_ID)::BIGINT AS ITEMS
      FROM purchases WHERE PERSON_ID IS NOT NULL GROUP BY PERSON_ID)
SELECT * FROM (SELECT row_number() OVER (ORDER BY PURCHASES DESC, PERSON_ID)::INTEGER AS RANK,
                      PERSON_ID, PURCHASES, ITEMS FROM c)
WHERE RANK <= 10
"""


def top_items_per_category(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most purchased products of each category."""
    per = _by_item(spark, base_dir)
    w = Window.partitionBy("CATEGORY").orderBy(F.col("PURCHASES").desc(), F.col("ITEM_ID").asc())
    ranked = per.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= n)
    return ranked.select("CATEGORY", "RANK", "ITEM_ID", "PURCHASES")


TOP_ITEMS_PER_CATEGORY_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_ITEM_CTE},
c AS (SELECT i.CATEGORY, t.ITEM_ID, count(*)::BIGINT AS PURCHASES
      FROM purchases t JOIN item_cur i ON t.ITEM_ID = i.ID GROUP BY i.CATEGORY, t.ITEM_ID)
SELECT CATEGORY, RANK, ITEM_ID, PURCHASES FROM (
  SELECT *, row_number() OVER (PARTITION BY CATEGORY ORDER BY PURCHASES DESC, ITEM_ID)::INTEGER AS RANK FROM c)
WHERE RANK <= 3
"""


def category_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of all purchases of known products."""
    per = as_table(_by_item(spark, base_dir).groupBy("CATEGORY").agg(F.sum("PURCHASES").alias("PURCHASES")), "categories")
    # The total is one scalar; reading it back keeps the per-category rows spread.
    total = per.agg(F.sum("PURCHASES")).first()[0] or 0
    return per.select(
        "CATEGORY", "PURCHASES", (F.col("PURCHASES") / F.lit(float(total))).alias("SHARE")
    )


CATEGORY_SHARE_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_ITEM_CTE},
c AS (SELECT i.CATEGORY, count(*)::BIGINT AS PURCHASES FROM purchases t JOIN item_cur i ON t.ITEM_ID = i.ID
      GROUP BY i.CATEGORY)
SELECT CATEGORY, PURCHASES, PURCHASES / (SELECT sum(PURCHASES) FROM c)::DOUBLE AS SHARE FROM c
"""


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per category: item prices summed over purchases."""
    counts = (
        _purchases(spark, base_dir)
        .groupBy("ITEM_ID")
        .agg(F.count(F.lit(1)).alias("N"))
    )
    cats = _item_categories(spark, base_dir)
    priced = counts.join(cats, "ITEM_ID", "inner").select(
        "CATEGORY", "N", lenient_float32(empty_as_null("PRICE")).alias("P")
    )
    usable = F.col("P").isNotNull() & ~F.isnan("P")
    agg = priced.groupBy("CATEGORY").agg(
        F.sum(F.when(usable, F.col("N")).otherwise(F.lit(0))).alias("PRICED"),
        F.sum(F.when(usable, F.col("N") * F.col("P").cast("double"))).alias("REVENUE"),
    )
    return agg.select(
        "CATEGORY",
        F.col("PRICED").cast("bigint").alias("PRICED"),
        F.when(F.col("PRICED") > 0, F.col("REVENUE")).alias("REVENUE"),
        F.when(F.col("PRICED") > 0, F.col("REVENUE") / F.col("PRICED")).alias("MEAN_PRICE"),
    )


REVENUE_BY_CATEGORY_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_ITEM_CTE},
x AS (SELECT i.CATEGORY, {lenient_float_sql("NULLIF(i.PRICE, '')")} AS P
      FROM purchases t JOIN item_cur i ON t.ITEM_ID = i.ID)
SELECT CATEGORY,
       count(*) FILTER (WHERE P IS NOT NULL AND NOT isnan(P))::BIGINT AS PRICED,
       sum(P::DOUBLE) FILTER (WHERE P IS NOT NULL AND NOT isnan(P)) AS REVENUE,
       (sum(P::DOUBLE) FILTER (WHERE P IS NOT NULL AND NOT isnan(P)))
         / NULLIF(count(*) FILTER (WHERE P IS NOT NULL AND NOT isnan(P)), 0) AS MEAN_PRICE
FROM x GROUP BY CATEGORY
"""


# ---------------------------------------------------------------- buyer x category


def _buyer_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases per (PERSON_ID, CATEGORY) for purchases of known items.

    The aggregate bounds the rows of any one buyer by the number of
    categories, so the join to people that follows carries no hot key.
    """
    return (
        _by_category(spark, base_dir)
        .groupBy("PERSON_ID", "CATEGORY")
        .agg(F.sum("N").alias("N"))
    )


def _current_people_loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    return person_load_columns(current_people(tables.people(spark, base_dir)))


def age_band_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and buyers by buyer age band (decades, 0-120) and product category."""
    pc = _buyer_category_counts(spark, base_dir)
    people = _current_people_loaded(spark, base_dir).select(
        F.col("ID").alias("PERSON_ID"), "AGE"
    )
    band = F.when(F.col("AGE").between(0, 120), (F.floor(F.col("AGE") / 10) * 10).cast("int"))
    joined = pc.join(people, "PERSON_ID", "inner").withColumn("AGE_BAND", band)
    return joined.groupBy("AGE_BAND", "CATEGORY").agg(
        F.sum("N").cast("bigint").alias("PURCHASES"),
        F.count_distinct("PERSON_ID").alias("BUYERS"),
    )


AGE_BAND_CATEGORY_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_PERSON_CTE}, {CURRENT_ITEM_CTE},
x AS (SELECT t.PERSON_ID, i.CATEGORY, {lenient_int_sql("NULLIF(p.AGE, '')")} AS AGE
      FROM purchases t JOIN item_cur i ON t.ITEM_ID = i.ID JOIN person_cur p ON t.PERSON_ID = p.ID)
SELECT CASE WHEN AGE BETWEEN 0 AND 120 THEN (floor(AGE / 10) * 10)::INTEGER END AS AGE_BAND, CATEGORY,
       count(*)::BIGINT AS PURCHASES, count(DISTINCT PERSON_ID)::BIGINT AS BUYERS
FROM x GROUP BY ALL
"""


def gender_category_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases by buyer's normalised gender and product category."""
    pc = _buyer_category_counts(spark, base_dir)
    people = current_people(tables.people(spark, base_dir)).select(
        F.col("ID").alias("PERSON_ID"), normalise_gender("GENDER").alias("GENDER")
    )
    return (
        pc.join(people, "PERSON_ID", "inner")
        .groupBy("GENDER", "CATEGORY")
        .agg(F.sum("N").cast("bigint").alias("PURCHASES"))
    )


GENDER_CATEGORY_MIX_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_PERSON_CTE}, {CURRENT_ITEM_CTE}
SELECT {normalise_gender_sql("p.GENDER")} AS GENDER, i.CATEGORY, count(*)::BIGINT AS PURCHASES
FROM purchases t JOIN item_cur i ON t.ITEM_ID = i.ID JOIN person_cur p ON t.PERSON_ID = p.ID
GROUP BY ALL
"""


def favourite_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each buyer's most purchased category, ties by the smallest category."""
    pc = _buyer_category_counts(spark, base_dir).where(
        F.col("PERSON_ID").isNotNull() & F.col("CATEGORY").isNotNull()
    )
    # min over (-count, category) is the most purchased, smallest category;
    # as an aggregate it combines map-side, so heavy buyers stay cheap.
    best = F.min(F.struct((-F.col("N")).alias("NEG"), F.col("CATEGORY").alias("C")))
    return pc.groupBy("PERSON_ID").agg(best.alias("B")).select(
        "PERSON_ID", F.col("B.C").alias("CATEGORY"), (-F.col("B.NEG")).cast("bigint").alias("PURCHASES")
    )


FAVOURITE_CATEGORY_SQL = f"""
WITH {PURCHASES_CTE}, {CURRENT_ITEM_CTE},
c AS (SELECT t.PERSON_ID, i.CATEGORY, count(*)::BIGINT AS PURCHASES
      FROM purchases t JOIN item_cur i ON t.ITEM_ID = i.ID
      WHERE t.PERSON_ID IS NOT NULL AND i.CATEGORY IS NOT NULL GROUP BY ALL)
SELECT PERSON_ID, CATEGORY, PURCHASES FROM (
  SELECT *, row_number() OVER (PARTITION BY PERSON_ID ORDER BY PURCHASES DESC, CATEGORY) AS rn FROM c)
WHERE rn = 1
"""


# ---------------------------------------------------------------- repeat and reuse


def repeat_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers who bought the same product more than once."""
    return (
        _purchases_by_buyer_item(spark, base_dir)
        .where(F.col("PERSON_ID").isNotNull() & F.col("ITEM_ID").isNotNull() & (F.col("N") >= 2))
        .select("PERSON_ID", "ITEM_ID", F.col("N").alias("PURCHASES"))
    )


REPEAT_PURCHASES_SQL = f"""
WITH {PURCHASES_CTE}
SELECT PERSON_ID, ITEM_ID, count(*)::BIGINT AS PURCHASES FROM purchases
WHERE PERSON_ID IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""


def item_reuse_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many products were purchased exactly k times, for every k."""
    per = (
        _purchases(spark, base_dir)
        .where(F.col("ITEM_ID").isNotNull())
        .groupBy("ITEM_ID")
        .agg(F.count(F.lit(1)).alias("PURCHASES"))
    )
    return per.groupBy("PURCHASES").agg(F.count(F.lit(1)).alias("ITEMS"))


ITEM_REUSE_HISTOGRAM_SQL = f"""
WITH {PURCHASES_CTE},
c AS (SELECT ITEM_ID, count(*)::BIGINT AS k FROM purchases WHERE ITEM_ID IS NOT NULL GROUP BY ITEM_ID)
SELECT k AS PURCHASES, count(*)::BIGINT AS ITEMS FROM c GROUP BY k
"""


def key_reuse_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct people and items per purchase: the generator's two reuse rates."""
    agg = _purchases(spark, base_dir).agg(
        F.count(F.lit(1)).alias("TRANSACTIONS"),
        F.count_distinct("PERSON_ID").alias("PEOPLE"),
        F.count_distinct("ITEM_ID").alias("ITEMS"),
    )
    return agg.select(
        "TRANSACTIONS", "PEOPLE", "ITEMS",
        (F.col("PEOPLE") / F.col("TRANSACTIONS")).alias("PEOPLE_PER_TRANSACTION"),
        (F.col("ITEMS") / F.col("TRANSACTIONS")).alias("ITEMS_PER_TRANSACTION"),
    )


KEY_REUSE_RATES_SQL = f"""
WITH {PURCHASES_CTE}
SELECT count(*)::BIGINT AS TRANSACTIONS, count(DISTINCT PERSON_ID)::BIGINT AS PEOPLE,
       count(DISTINCT ITEM_ID)::BIGINT AS ITEMS,
       count(DISTINCT PERSON_ID) / count(*)::DOUBLE AS PEOPLE_PER_TRANSACTION,
       count(DISTINCT ITEM_ID) / count(*)::DOUBLE AS ITEMS_PER_TRANSACTION
FROM purchases
"""


# ---------------------------------------------------------------- distributions


def _lower_quantile(q_num: int, q_den: int):
    """Smallest count K whose running frequency CUM reaches q_num/q_den of N."""
    return F.min(F.when(F.col("CUM") * q_den >= F.col("N") * q_num, F.col("K")))


def purchases_per_person_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean, median, 90th and 99th percentile and maximum of purchases per buyer.

    Counts per buyer collapse to a histogram (count value -> buyers), whose
    size is bounded by the number of distinct count values; the percentiles
    are read off its running sum, so no step sorts the buyers themselves.
    """
    per = (
        _purchases(spark, base_dir)
        .where(F.col("PERSON_ID").isNotNull())
        .groupBy("PERSON_ID")
        .agg(F.count(F.lit(1)).alias("K"))
    )
    hist = per.groupBy("K").agg(F.count(F.lit(1)).alias("F"))
    # The histogram has one row per distinct count value, a set far smaller
    # than the buyers, so ordering it in one window partition is cheap.
    w = Window.orderBy("K").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("CUM", F.sum("F").over(w)).withColumn(
        "N", F.sum("F").over(Window.partitionBy())
    )
    return hist.agg(
        F.sum("F").cast("bigint").alias("BUYERS"),
        (F.sum(F.col("K") * F.col("F")) / F.sum("F")).alias("MEAN"),
        _lower_quantile(50, 100).alias("P50"),
        _lower_quantile(90, 100).alias("P90"),
        _lower_quantile(99, 100).alias("P99"),
        F.max("K").alias("MAX"),
    )


PURCHASES_PER_PERSON_MEDIAN_SQL = f"""
WITH {PURCHASES_CTE},
c AS (SELECT PERSON_ID, count(*)::BIGINT AS k FROM purchases WHERE PERSON_ID IS NOT NULL GROUP BY PERSON_ID),
r AS (SELECT k, row_number() OVER (ORDER BY k) AS rk, count(*) OVER () AS total FROM c)
SELECT count(*)::BIGINT AS BUYERS, avg(k)::DOUBLE AS MEAN,
       min(k) FILTER (WHERE rk * 100 >= total * 50) AS P50,
       min(k) FILTER (WHERE rk * 100 >= total * 90) AS P90,
       min(k) FILTER (WHERE rk * 100 >= total * 99) AS P99,
       max(k) AS MAX
FROM r
"""


def hot_key_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key skew of PERSON_ID and ITEM_ID over all transaction rows.

    Per column: distinct keys, the hottest key and its share, and the share
    of rows held by the top one percent of keys.  Each column's key counts
    collapse to a histogram of count values, from which the top-1% sum is
    read exactly without ranking the keys.
    """
    txn = tables.transactions(spark, base_dir)
    all_rows = float(txn.count())
    rows = []
    for column in ["PERSON_ID", "ITEM_ID"]:
        counts = as_table(
            txn.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("KEY"))
            .agg(F.count(F.lit(1)).alias("N")),
            "key-counts",
        )
        top = counts.agg(
            F.count(F.lit(1)).alias("KEYS"),
            F.min(F.struct((-F.col("N")).alias("NEG"), F.col("KEY").alias("K"))).alias("T"),
        ).first()
        keys = top["KEYS"]
        k = -(-keys // 100)
        # Histogram of count values, largest first: the top k keys take whole
        # buckets until k is reached and part of the boundary bucket.
        hist = counts.groupBy("N").agg(F.count(F.lit(1)).alias("F"))
        w = Window.orderBy(F.col("N").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("CUM", F.sum("F").over(w))
        take = F.greatest(F.lit(0), F.least(F.col("F"), F.lit(k) - (F.col("CUM") - F.col("F"))))
        top_sum = hist.agg(F.sum(F.col("N") * take)).first()[0] or 0
        top_key = top["T"]["K"] if top["T"] is not None else None
        top_rows = -top["T"]["NEG"] if top["T"] is not None else None
        rows.append((
            column, keys, top_key, top_rows,
            None if top_rows is None or not all_rows else top_rows / all_rows,
            (top_sum / all_rows) if all_rows else None,
        ))
    schema = (
        "COLUMN_NAME STRING, KEYS BIGINT, TOP_KEY STRING, TOP_ROWS BIGINT, "
        "TOP_SHARE DOUBLE, TOP1PCT_SHARE DOUBLE"
    )
    return spark.createDataFrame(rows, schema)


HOT_KEY_REPORT_SQL = """
WITH n AS (SELECT count(*)::DOUBLE AS all_rows FROM txn_csv),
pk AS (SELECT 'PERSON_ID' AS COLUMN_NAME, PERSON_ID AS KEY, count(*) AS N FROM txn_csv
       WHERE PERSON_ID IS NOT NULL GROUP BY ALL
       UNION ALL
       SELECT 'ITEM_ID', ITEM_ID, count(*) FROM txn_csv WHERE ITEM_ID IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY COLUMN_NAME ORDER BY N DESC, KEY) AS rk,
             count(*) OVER (PARTITION BY COLUMN_NAME) AS KEYS FROM pk)
SELECT COLUMN_NAME, any_value(KEYS)::BIGINT AS KEYS,
       min(KEY) FILTER (WHERE rk = 1) AS TOP_KEY,
       min(N) FILTER (WHERE rk = 1)::BIGINT AS TOP_ROWS,
       min(N) FILTER (WHERE rk = 1) / any_value(all_rows) AS TOP_SHARE,
       sum(N) FILTER (WHERE rk <= ceil(KEYS / 100.0)) / any_value(all_rows) AS TOP1PCT_SHARE
FROM r, n GROUP BY COLUMN_NAME
"""


def daily_file_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, transactions, buyers and files per UTC day of the file time."""
    txn = tables.transactions(spark, base_dir)
    # The UTC day from the epoch, independent of the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("FILE_TIME") / F.lit(86_400_000_000)).cast("int"))
    return (
        txn.withColumn("DAY", day)
        .groupBy("DAY")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_distinct("ID").alias("TRANSACTIONS"),
            F.count_distinct("PERSON_ID").alias("BUYERS"),
            F.count_distinct("SRC_FILE").alias("FILES"),
        )
    )


DAILY_FILE_ACTIVITY_SQL = """
SELECT CAST(timezone('UTC', FILE_TIME) AS DATE) AS DAY, count(*)::BIGINT AS ROWS,
       count(DISTINCT ID)::BIGINT AS TRANSACTIONS, count(DISTINCT PERSON_ID)::BIGINT AS BUYERS,
       count(DISTINCT SRC_FILE)::BIGINT AS FILES
FROM txn_csv GROUP BY ALL
"""
