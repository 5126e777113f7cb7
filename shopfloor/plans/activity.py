"""Reports and tables over time: retention, buying sessions, prices in force, versions of people.

A purchase is a distinct (ID, PERSON_ID, ITEM_ID) row; its time is when it was
first written, so later copies of a file change nothing.  Purchases collapse
to counts per key and file time before any window or join, so a window holds
at most one row per file, however many purchases a buyer or product has.

Days and weeks are those of UTC, whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null, lenient_float32
from shopfloor.operators.baskets import basket_items, pairs_within_groups
from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.lineage import as_table
from shopfloor.operators.versions import (
    ITEM_VERSION_ORDER,
    PERSON_VERSION_ORDER,
    PURCHASE_KEY,
    current_items,
    distinct_purchases,
    person_load_columns,
)
from shopfloor.plans.sql_common import (
    CURRENT_ITEM_CTE,
    PEOPLE_LOAD_COLUMNS,
    PURCHASES_CTE,
    lenient_float_sql,
)
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from shopfloor.sources.workspace import fresh_dir

MICROS_PER_HOUR = 3_600_000_000

_TIMED_SQL = "timed AS (SELECT ID, PERSON_ID, ITEM_ID, min(FILE_TIME) AS T FROM txn_csv GROUP BY ALL)"


def timed_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with T, the time it was first written."""
    return tables.transactions(spark, base_dir).groupBy(*PURCHASE_KEY).agg(F.min("FILE_TIME").alias("T"))


def utc_day(time: Column) -> Column:
    """Days from 1970-01-01 to the UTC date of ``time``."""
    return F.floor(F.unix_micros(time) / (24 * MICROS_PER_HOUR)).cast("int")


def utc_monday(time: Column) -> Column:
    """Days from 1970-01-01 (a Thursday) to the Monday of the week of ``time``."""
    return utc_day(time) - F.pmod(utc_day(time) + 3, F.lit(7))


# ---------------------------------------------------------------- buyers


def buyer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many buyers of each first-purchase week buy again in each later week.

    A buyer's weeks are gathered in one array, bounded by the number of weeks.
    """
    bought = timed_purchases(spark, base_dir).where(F.col("PERSON_ID").isNotNull())
    weeks = bought.groupBy("PERSON_ID").agg(F.collect_set(utc_monday(F.col("T"))).alias("WEEKS"))
    active = weeks.select(F.array_min("WEEKS").alias("COHORT"), F.explode("WEEKS").alias("WEEK"))
    counts = as_table(active.groupBy("COHORT", "WEEK").agg(F.count(F.lit(1)).alias("BUYERS")), "retention")
    # In its own week all of a cohort is active.
    sizes = counts.where("WEEK = COHORT").select("COHORT", F.col("BUYERS").alias("SIZE"))
    return counts.join(sizes, "COHORT").select(
        F.date_from_unix_date("COHORT").alias("COHORT_WEEK"),
        ((F.col("WEEK") - F.col("COHORT")) / 7).cast("int").alias("WEEKS_SINCE"),
        "BUYERS",
        (F.col("BUYERS") / F.col("SIZE")).alias("RETENTION"),
    )


BUYER_RETENTION_SQL = f"""
WITH {_TIMED_SQL},
a AS (SELECT DISTINCT PERSON_ID, date_trunc('week', T)::DATE AS W FROM timed WHERE PERSON_ID IS NOT NULL),
c AS (SELECT *, min(W) OVER (PARTITION BY PERSON_ID) AS C FROM a),
n AS (SELECT C, W, count(*)::BIGINT AS BUYERS FROM c GROUP BY ALL)
SELECT C AS COHORT_WEEK, ((W - C) // 7)::INTEGER AS WEEKS_SINCE, BUYERS,
       BUYERS / (SELECT count(DISTINCT PERSON_ID) FROM c WHERE c.C = n.C)::DOUBLE AS RETENTION
FROM n
"""


def session_purchases(spark: SparkSession, base_dir: str, gap_hours: float = 24) -> DataFrame:
    """N purchases per buyer, time and product, with SESSION_START, the first time of the session they fall in.

    A session ends where more than ``gap_hours`` lie between two purchases.
    """
    bought = timed_purchases(spark, base_dir).where(F.col("PERSON_ID").isNotNull())
    per_item = as_table(bought.groupBy("PERSON_ID", "T", "ITEM_ID").agg(F.count(F.lit(1)).alias("N")), "sessions")
    in_time = Window.partitionBy("PERSON_ID").orderBy("T")
    gap = F.unix_micros("T") - F.unix_micros(F.lag("T").over(in_time))
    starts = F.when(gap.isNull() | (gap > gap_hours * MICROS_PER_HOUR), F.col("T"))
    times = per_item.select("PERSON_ID", "T").distinct().withColumn("STARTS", starts)
    times = times.select("PERSON_ID", "T", F.max("STARTS").over(in_time).alias("SESSION_START"))
    return per_item.join(times, ["PERSON_ID", "T"])


def transactions_by_buyer_session(spark: SparkSession, base_dir: str, gap_hours: float = 24) -> DataFrame:
    """Each buyer's purchases in sessions, split where more than ``gap_hours`` lie between two purchases."""
    return session_purchases(spark, base_dir, gap_hours).groupBy("PERSON_ID", "SESSION_START").agg(
        F.max("T").alias("SESSION_END"),
        F.sum("N").alias("PURCHASES"),
        F.count_distinct("ITEM_ID").alias("ITEMS"),
    )


TRANSACTIONS_BY_BUYER_SESSION_SQL = f"""
WITH {_TIMED_SQL},
g AS (SELECT *, coalesce(T - lag(T) OVER w > INTERVAL 24 HOUR, true) AS first
      FROM timed WHERE PERSON_ID IS NOT NULL WINDOW w AS (PARTITION BY PERSON_ID ORDER BY T)),
s AS (SELECT *, sum(first::INTEGER) OVER (PARTITION BY PERSON_ID ORDER BY T) AS n FROM g)
SELECT PERSON_ID, min(T) AS SESSION_START, max(T) AS SESSION_END, count(*)::BIGINT AS PURCHASES,
       count(DISTINCT ITEM_ID)::BIGINT AS ITEMS
FROM s GROUP BY PERSON_ID, n
"""


def repurchase_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """The estimated share of buyers who have not come back after so many days (Kaplan-Meier).

    Buyers who have not returned yet count as at risk up to the latest day with
    purchases.  They shrink to one row per duration before anything is put in
    order, so that part depends on the number of days, not of buyers.
    """
    bought = timed_purchases(spark, base_dir).where(F.col("PERSON_ID").isNotNull())
    days = as_table(bought.select("PERSON_ID", utc_day(F.col("T")).alias("DAY")).distinct(), "buying-days")
    first = days.groupBy("PERSON_ID").agg(F.array_sort(F.collect_set("DAY")).alias("D"))
    back = F.get("D", F.lit(1))
    last = F.lit(days.agg(F.max("DAY")).first()[0]).cast("int")
    lasted = first.select((F.coalesce(back, last) - F.get("D", F.lit(0))).alias("DAYS"), back.isNotNull().alias("BACK"))
    counts = lasted.groupBy("DAYS").agg(F.count(F.lit(1)).alias("N"), F.count_if("BACK").alias("RETURNED"))
    later = counts.withColumn("AT_RISK", F.sum("N").over(Window.orderBy(F.desc("DAYS")))).where("RETURNED > 0")
    staying = F.product(1 - F.col("RETURNED") / F.col("AT_RISK")).over(Window.orderBy("DAYS"))
    return later.select("DAYS", "AT_RISK", "RETURNED", staying.alias("NOT_YET"))


REPURCHASE_SURVIVAL_SQL = f"""
WITH {_TIMED_SQL},
d AS (SELECT DISTINCT PERSON_ID, T::DATE AS D FROM timed WHERE PERSON_ID IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS n, lead(D) OVER w AS B FROM d WINDOW w AS (PARTITION BY PERSON_ID ORDER BY D)),
l AS (SELECT coalesce(B, (SELECT max(D) FROM d)) - D AS DAYS, B IS NOT NULL AS BACK FROM o WHERE n = 1),
r AS (SELECT DAYS, count(*) AS RETURNED, (SELECT count(*) FROM l a WHERE a.DAYS >= l.DAYS) AS AT_RISK FROM l WHERE BACK GROUP BY DAYS)
SELECT DAYS::INTEGER AS DAYS, AT_RISK::BIGINT AS AT_RISK, RETURNED::BIGINT AS RETURNED,
       (SELECT product(1 - e.RETURNED / e.AT_RISK::DOUBLE) FROM r e WHERE e.DAYS <= r.DAYS) AS NOT_YET
FROM r
"""


# ---------------------------------------------------------------- products


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and revenue per day, at the price in force when each purchase was written.

    Prices and counts of purchases are laid on one time line per product.  A
    product's first price also stands at the start of its line, for purchases
    written before any item file.
    """
    counts = timed_purchases(spark, base_dir).groupBy("ITEM_ID", "T").agg(F.count(F.lit(1)).alias("N"))
    row = F.struct(*[F.col(c) for c in ITEM_VERSION_ORDER[1:]])
    prices = tables.items(spark, base_dir).where(F.col("ID").isNotNull()).groupBy(
        F.col("ID").alias("ITEM_ID"), F.col("FILE_TIME").alias("T")
    ).agg(F.max(row).alias("ITEM"))
    first = prices.groupBy("ITEM_ID").agg(F.min_by("ITEM", "T").alias("ITEM"))
    line = (
        prices.withColumn("KIND", F.lit(1))
        .unionByName(first.withColumn("KIND", F.lit(0)), allowMissingColumns=True)
        .unionByName(counts.withColumn("KIND", F.lit(2)), allowMissingColumns=True)
    )
    in_time = Window.partitionBy("ITEM_ID").orderBy(F.col("KIND") > 0, "T", "KIND")
    in_force = F.last("ITEM", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    sold = line.withColumn("ITEM", in_force).where("KIND = 2")
    price = lenient_float32(empty_as_null(F.col("ITEM.PRICE"))).cast("double")
    sold = sold.select(utc_day(F.col("T")).alias("D"), "N", price.alias("P"))
    usable = F.abs("P") < float("inf")  # false for NaN, which is greater than all numbers
    return sold.groupBy(F.date_from_unix_date("D").alias("DAY")).agg(
        F.sum("N").alias("PURCHASES"),
        F.sum(F.when(usable, F.col("N")).otherwise(0)).alias("PRICED"),
        F.sum(F.when(usable, F.col("N") * F.col("P"))).alias("REVENUE"),
    )


DAILY_REVENUE_SQL = f"""
WITH {_TIMED_SQL},
n AS (SELECT ITEM_ID, T, count(*) AS N FROM timed GROUP BY ALL),
j AS (SELECT n.*, {lenient_float_sql("NULLIF(i.PRICE, '')")} AS P, row_number() OVER (
        PARTITION BY n.ITEM_ID, n.T
        ORDER BY i.FILE_TIME <= n.T DESC, CASE WHEN i.FILE_TIME <= n.T THEN i.FILE_TIME END DESC, i.FILE_TIME,
                 i.SRC_FILE DESC, i.PRICE DESC NULLS LAST, i.CATEGORY DESC NULLS LAST) AS rn
      FROM n LEFT JOIN item_csv i ON i.ID = n.ITEM_ID)
SELECT T::DATE AS DAY, sum(N)::BIGINT AS PURCHASES,
       coalesce(sum(N) FILTER (WHERE isfinite(P)), 0)::BIGINT AS PRICED,
       sum(N * P::DOUBLE) FILTER (WHERE isfinite(P)) AS REVENUE
FROM j WHERE rn = 1 GROUP BY 1
"""


def category_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category pairs held by more baskets than chance would give, with their lift.

    Baskets shrink to their categories before pairs are made, so their number
    depends on the category names a buyer has, not on the products.
    """
    baskets = as_table(basket_items(tables.transactions(spark, base_dir)), "baskets")
    total = baskets.select("PERSON_ID").distinct().count()
    items = current_items(tables.items(spark, base_dir)).where(F.col("CATEGORY").isNotNull())
    items = bounded_broadcast(items.select(F.col("ID").alias("ITEM_ID"), "CATEGORY"))
    held = as_table(baskets.join(items, "ITEM_ID").select("PERSON_ID", "CATEGORY").distinct(), "basket-categories")
    sizes = as_table(held.groupBy("CATEGORY").agg(F.count(F.lit(1)).alias("N")), "category-buyers")
    pairs = pairs_within_groups(held, "PERSON_ID", "CATEGORY").groupBy(
        F.col("A").alias("CATEGORY_A"), F.col("B").alias("CATEGORY_B")
    ).agg(F.count(F.lit(1)).alias("BUYERS"))
    for side in "AB":
        pairs = pairs.join(sizes.select(F.col("CATEGORY").alias(f"CATEGORY_{side}"), F.col("N").alias(f"N_{side}")),
                           f"CATEGORY_{side}")
    # Exact beyond 64 bits, as the products grow with the square of the buyers.
    both = F.col("BUYERS").cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)")
    chance = F.col("N_A").cast("decimal(19,0)") * F.col("N_B").cast("decimal(19,0)")
    lift = both.cast("double") / chance.cast("double")
    return pairs.where(both > chance).select("CATEGORY_A", "CATEGORY_B", "BUYERS", lift.alias("LIFT"))


CATEGORY_AFFINITY_SQL = f"""
WITH {CURRENT_ITEM_CTE},
b AS (SELECT DISTINCT PERSON_ID, ITEM_ID FROM txn_csv WHERE PERSON_ID IS NOT NULL AND ITEM_ID IS NOT NULL),
h AS (SELECT DISTINCT b.PERSON_ID, i.CATEGORY FROM b JOIN item_cur i ON i.ID = b.ITEM_ID WHERE i.CATEGORY IS NOT NULL),
n AS (SELECT CATEGORY, count(*) AS N FROM h GROUP BY ALL),
p AS (SELECT x.CATEGORY AS A, y.CATEGORY AS B, count(*)::BIGINT AS BUYERS
      FROM h x JOIN h y ON x.PERSON_ID = y.PERSON_ID AND x.CATEGORY < y.CATEGORY GROUP BY ALL),
t AS (SELECT count(DISTINCT PERSON_ID) AS B FROM b)
SELECT p.A AS CATEGORY_A, p.B AS CATEGORY_B, BUYERS, (BUYERS * t.B)::DOUBLE / (na.N * nb.N) AS LIFT
FROM p, t, n na, n nb WHERE na.CATEGORY = p.A AND nb.CATEGORY = p.B AND BUYERS * t.B > na.N * nb.N
"""


def category_path_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases, products and buyers at every level of the catalogue's category paths."""
    feed = tables.product_feed(spark, base_dir).where(F.col("id").isNotNull())
    latest = feed.groupBy(F.col("id").alias("ITEM_ID")).agg(F.max_by("categories", "seq").alias("C"))
    names = F.filter(F.transform(F.split("C", ","), lambda name: F.trim(name)), lambda name: name != "")
    paths = bounded_broadcast(latest.select("ITEM_ID", names.alias("NAMES")).where(F.size("NAMES") > 0))
    counts = distinct_purchases(tables.transactions(spark, base_dir)).groupBy("ITEM_ID", "PERSON_ID").agg(
        F.count(F.lit(1)).alias("N")
    )
    prefixes = F.transform(F.sequence(F.lit(1), F.size("NAMES")), lambda level: F.slice("NAMES", F.lit(1), level))
    return (
        counts.join(paths, "ITEM_ID")
        .select("ITEM_ID", "PERSON_ID", "N", F.explode(prefixes).alias("PATH"))
        .groupBy("PATH")
        .agg(
            F.sum("N").alias("PURCHASES"),
            F.count_distinct("ITEM_ID").alias("ITEMS"),
            F.count_distinct("PERSON_ID").alias("BUYERS"),
        )
        .select("PATH", F.size("PATH").alias("LEVEL"), "PURCHASES", "ITEMS", "BUYERS")
    )


CATEGORY_PATH_PURCHASES_SQL = f"""
WITH {PURCHASES_CTE},
c AS (SELECT id, list_filter(list_transform(string_split(arg_max_null(categories, seq), ','),
                                            lambda x: trim(x)), lambda x: x <> '') AS names
      FROM product_feed WHERE id IS NOT NULL GROUP BY id),
x AS (SELECT id, unnest(list_transform(range(1, len(names) + 1), lambda k: names[1:k])) AS PATH FROM c)
SELECT PATH, len(PATH)::INTEGER AS LEVEL, count(*)::BIGINT AS PURCHASES,
       count(DISTINCT t.ITEM_ID)::BIGINT AS ITEMS, count(DISTINCT t.PERSON_ID)::BIGINT AS BUYERS
FROM purchases t JOIN x ON x.id = t.ITEM_ID GROUP BY PATH
"""


# ---------------------------------------------------------------- people


def people_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every version of a person with the period it was valid.

    The rows are written as table ``people_history`` under ``root`` and read from it.
    """
    row = F.struct(*[F.col(c) for c in PERSON_VERSION_ORDER[1:]])
    states = tables.people(spark, base_dir).groupBy("ID", "FILE_TIME").agg(F.max(row).alias("S"))
    states = states.select("ID", F.col("ID").alias("KEY"), F.col("FILE_TIME").alias("VALID_FROM"), "S.*")
    states = person_load_columns(states, keep=["KEY", "VALID_FROM"])
    in_time = Window.partitionBy("KEY").orderBy("VALID_FROM")
    details = F.struct("TITLE", "NAME", "AGE", "GENDER", "FIRST_NAME", "LAST_NAME")
    changed = states.withColumn("CHANGED", ~details.eqNullSafe(F.lag(details).over(in_time))).where("CHANGED")
    history = changed.withColumn("VALID_TO", F.lead("VALID_FROM").over(in_time)).drop("KEY", "CHANGED")
    target = FolderTarget(spark, root or fresh_dir(spark, "people-history"))
    target.replace("people_history", history)
    return target.read("people_history")


PEOPLE_HISTORY_SQL = f"""
WITH s AS (SELECT * FROM person_csv QUALIFY row_number() OVER (
             PARTITION BY ID, FILE_TIME ORDER BY SRC_FILE DESC, AGE DESC NULLS LAST, NAME DESC NULLS LAST,
             TITLE DESC NULLS LAST, GENDER DESC NULLS LAST) = 1),
l AS (SELECT ID AS KEY, FILE_TIME AS VALID_FROM, {PEOPLE_LOAD_COLUMNS} FROM s),
c AS (SELECT * FROM l WINDOW w AS (PARTITION BY KEY ORDER BY VALID_FROM)
      QUALIFY row_number() OVER w = 1
        OR row(TITLE, NAME, AGE, GENDER) IS DISTINCT FROM lag(row(TITLE, NAME, AGE, GENDER)) OVER w)
SELECT ID, TITLE, NAME, AGE, GENDER, FIRST_NAME, LAST_NAME, VALID_FROM,
       lead(VALID_FROM) OVER (PARTITION BY KEY ORDER BY VALID_FROM) AS VALID_TO FROM c
"""
