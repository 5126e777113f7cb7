"""Data-quality reports over the CSV directories.

They find what the generator and reruns leave behind: copied files, repeated
lines, reused transaction IDs, keys that resolve to nothing, unreferenced
dimension rows, malformed names, genders, ages and keys.  Each report is a
set of aggregates; joins happen between already aggregated key sets, so no
hot key reaches a single join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import (
    empty_as_null,
    gender_from_title,
    is_canonical_uuid,
    lenient_float32,
    lenient_int,
    name_token_count,
    normalise_gender,
)
from shopfloor.operators.joins import bounded_broadcast, hot_key_join
from shopfloor.operators.lineage import as_table
from shopfloor.operators.versions import PURCHASE_KEY, distinct_purchases, item_load_columns, person_load_columns
from shopfloor.plans.sql_common import lenient_float_sql, lenient_int_sql, normalise_gender_sql
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget, TableTarget
from shopfloor.sources.workspace import fresh_dir

ROW_CAP = 50_000

# CSV columns of each directory, and the table each directory feeds.
CSV_COLUMNS = {
    "person": ["ID", "TITLE", "NAME", "AGE", "GENDER"],
    "item": ["ID", "PRICE", "CATEGORY"],
    "transaction": ["ID", "PERSON_ID", "ITEM_ID"],
}


def _directories(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "person": tables.people(spark, base_dir),
        "item": tables.items(spark, base_dir),
        "transaction": tables.transactions(spark, base_dir),
    }


# ---------------------------------------------------------------- files


def file_row_cap_check(spark: SparkSession, base_dir: str, cap: int = ROW_CAP) -> DataFrame:
    """Rows per CSV file of the three directories, flagged when over the cap."""
    parts = []
    for name, df in _directories(spark, base_dir).items():
        parts.append(
            df.groupBy("SRC_FILE")
            .agg(F.count(F.lit(1)).alias("ROWS"), F.max("FILE_TIME").alias("FILE_TIME"))
            .select(
                F.lit(name).alias("TABLE_NAME"), "SRC_FILE", "ROWS", "FILE_TIME",
                (F.col("ROWS") > cap).alias("OVER_CAP"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


FILE_ROW_CAP_CHECK_SQL = """
SELECT TABLE_NAME, SRC_FILE, count(*)::BIGINT AS ROWS, max(FILE_TIME) AS FILE_TIME, count(*) > 50000 AS OVER_CAP
FROM (SELECT 'person' AS TABLE_NAME, SRC_FILE, FILE_TIME FROM person_csv
      UNION ALL SELECT 'item', SRC_FILE, FILE_TIME FROM item_csv
      UNION ALL SELECT 'transaction', SRC_FILE, FILE_TIME FROM txn_csv)
GROUP BY TABLE_NAME, SRC_FILE
"""


def _row_hash(columns: list[str], seed_a: bool) -> Column:
    """A 64-bit hash of a row's values in which NULL differs from every value."""
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    h = F.xxhash64(*parts) if seed_a else F.hash(*parts).cast("bigint")
    return h.cast("decimal(38,0)")


def content_fingerprints(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per SRC_FILE: row count, two order-independent sums of row hashes, file time.

    Equal multisets of rows give equal fingerprints; the two independent
    hashes make a false match between different files vanishingly unlikely.
    The sums are DECIMAL so they cannot overflow.
    """
    return df.groupBy("SRC_FILE").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.sum(_row_hash(columns, True)).alias("H1"),
        F.sum(_row_hash(columns, False)).alias("H2"),
        F.min("FILE_TIME").alias("FILE_TIME"),
    )


def duplicate_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files that repeat an earlier file's rows under another name.

    Each table is scanned once: the fingerprints hold one row per file, and
    a window over equal fingerprints (spilling if a content repeats in very
    many files) finds each group's earliest file without a second scan.
    """
    parts = []
    same_content = Window.partitionBy("ROWS", "H1", "H2")
    for name, df in _directories(spark, base_dir).items():
        fp = content_fingerprints(df, CSV_COLUMNS[name]).where(
            F.col("H1").isNotNull() & F.col("H2").isNotNull()
        )
        copies = fp.select(
            "*",
            F.min(F.struct("FILE_TIME", "SRC_FILE")).over(same_content).alias("ORIG"),
            F.count(F.lit(1)).over(same_content).alias("FILES"),
        ).where((F.col("FILES") >= 2) & (F.col("SRC_FILE") != F.col("ORIG.SRC_FILE")))
        parts.append(
            copies.select(
                F.lit(name).alias("TABLE_NAME"), "SRC_FILE",
                F.col("ORIG.SRC_FILE").alias("COPY_OF"), "ROWS",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _duplicate_files_sql(name: str, table: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""
SELECT '{name}' AS TABLE_NAME, SRC_FILE, COPY_OF, ROWS FROM (
  SELECT SRC_FILE, ROWS,
         first(SRC_FILE ORDER BY FILE_TIME, SRC_FILE) OVER (PARTITION BY content) AS COPY_OF,
         count(*) OVER (PARTITION BY content) AS files
  FROM (SELECT SRC_FILE, min(FILE_TIME) AS FILE_TIME, count(*)::BIGINT AS ROWS,
               list(to_json(struct_pack({cols})) ORDER BY to_json(struct_pack({cols}))) AS content
        FROM {table} GROUP BY SRC_FILE))
WHERE files >= 2 AND SRC_FILE <> COPY_OF"""


DUPLICATE_FILES_SQL = " UNION ALL ".join(
    _duplicate_files_sql(n, t, CSV_COLUMNS[n])
    for n, t in [("person", "person_csv"), ("item", "item_csv"), ("transaction", "txn_csv")]
)


# ---------------------------------------------------------------- transactions


def duplicate_transaction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transaction IDs on two or more rows: plain repeats versus reused IDs."""
    return (
        tables.transactions(spark, base_dir)
        .groupBy("ID")
        .agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.count_distinct(F.struct("PERSON_ID", "ITEM_ID")).alias("VARIANTS"),
            F.count_distinct("SRC_FILE").alias("FILES"),
        )
        .where(F.col("ROWS") >= 2)
    )


DUPLICATE_TRANSACTION_IDS_SQL = """
SELECT ID, count(*)::BIGINT AS ROWS,
       count(DISTINCT struct_pack(p := PERSON_ID, i := ITEM_ID))::BIGINT AS VARIANTS,
       count(DISTINCT SRC_FILE)::BIGINT AS FILES
FROM txn_csv GROUP BY ID HAVING count(*) >= 2
"""


def transactions_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct transaction once, with when it was first written and how often.

    The rows are written as table ``distinct_transactions`` under ``root`` and read from it.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "transactions-dedup"))
    target.replace(
        "distinct_transactions",
        tables.transactions(spark, base_dir)
        .groupBy(*PURCHASE_KEY)
        .agg(F.min("FILE_TIME").alias("FIRST_SEEN"), F.count(F.lit(1)).alias("COPIES")),
    )
    return target.read("distinct_transactions")


TRANSACTIONS_DEDUP_SQL = """
SELECT ID, PERSON_ID, ITEM_ID, min(FILE_TIME) AS FIRST_SEEN, count(*)::BIGINT AS COPIES
FROM txn_csv GROUP BY ALL
"""


def _known_ids(df: DataFrame, alias: str) -> DataFrame:
    return df.select(F.col("ID").alias(alias)).distinct().withColumn(alias + "_KNOWN", F.lit(True))


def orphan_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct transactions whose buyer or product is not in the person or item rows."""
    txn = tables.transactions(spark, base_dir)
    purchases = distinct_purchases(txn)
    people = _known_ids(tables.people(spark, base_dir), "P")
    items = bounded_broadcast(_known_ids(tables.items(spark, base_dir), "I"))
    flagged = hot_key_join(purchases, people, "PERSON_ID", "P", how="left", key_source=txn)
    flagged = flagged.join(items, flagged["ITEM_ID"] == items["I"], "left")
    p_miss = F.col("PERSON_ID").isNotNull() & F.col("P_KNOWN").isNull()
    i_miss = F.col("ITEM_ID").isNotNull() & F.col("I_KNOWN").isNull()
    missing = (
        F.when(p_miss & i_miss, F.lit("both"))
        .when(p_miss, F.lit("person"))
        .when(i_miss, F.lit("item"))
    )
    return flagged.select(*PURCHASE_KEY, missing.alias("MISSING")).where(
        F.col("MISSING").isNotNull()
    )


ORPHAN_TRANSACTIONS_SQL = """
WITH t AS (SELECT DISTINCT ID, PERSON_ID, ITEM_ID FROM txn_csv),
f AS (SELECT *, PERSON_ID IS NOT NULL AND PERSON_ID NOT IN (SELECT ID FROM person_csv) AS pm,
                ITEM_ID IS NOT NULL AND ITEM_ID NOT IN (SELECT ID FROM item_csv) AS im FROM t)
SELECT ID, PERSON_ID, ITEM_ID,
       CASE WHEN pm AND im THEN 'both' WHEN pm THEN 'person' ELSE 'item' END AS MISSING
FROM f WHERE pm OR im
"""


def _unused(dim: DataFrame, used: DataFrame) -> DataFrame:
    per_id = dim.groupBy("ID").agg(F.count_distinct("SRC_FILE").alias("FILES"))
    return per_id.join(used, per_id["ID"] == used["K"], "left_anti")


def unused_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person IDs no transaction refers to, with the number of files holding them."""
    used = tables.transactions(spark, base_dir).select(F.col("PERSON_ID").alias("K")).distinct()
    return _unused(tables.people(spark, base_dir), used)


UNUSED_PEOPLE_SQL = """
SELECT ID, count(DISTINCT SRC_FILE)::BIGINT AS FILES FROM person_csv
WHERE ID NOT IN (SELECT PERSON_ID FROM txn_csv WHERE PERSON_ID IS NOT NULL) GROUP BY ID
"""


def unused_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item IDs no transaction refers to, with the number of files holding them."""
    used = tables.transactions(spark, base_dir).select(F.col("ITEM_ID").alias("K")).distinct()
    return _unused(tables.items(spark, base_dir), used)


UNUSED_ITEMS_SQL = """
SELECT ID, count(DISTINCT SRC_FILE)::BIGINT AS FILES FROM item_csv
WHERE ID NOT IN (SELECT ITEM_ID FROM txn_csv WHERE ITEM_ID IS NOT NULL) GROUP BY ID
"""


def transaction_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of health counts for the transaction data."""
    txn = tables.transactions(spark, base_dir)
    purchases = as_table(distinct_purchases(txn), "purchases")
    rows = txn.count()
    reused = (
        purchases.groupBy("ID").agg(F.count(F.lit(1)).alias("N")).where(F.col("N") >= 2).count()
    )
    base = purchases.agg(
        F.count(F.lit(1)).alias("DISTINCT_ROWS"),
        F.sum(F.when(F.col("PERSON_ID").isNull() | (F.col("PERSON_ID") == ""), 1).otherwise(0)).alias("NP"),
        F.sum(F.when(F.col("ITEM_ID").isNull() | (F.col("ITEM_ID") == ""), 1).otherwise(0)).alias("NI"),
    ).first()

    def orphans(key: str, dim: DataFrame) -> int:
        per_key = purchases.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("K")).agg(
            F.count(F.lit(1)).alias("N")
        )
        known = dim.select(F.col("ID").alias("K")).distinct()
        missing = per_key.join(known, "K", "left_anti")
        return missing.agg(F.sum("N")).first()[0] or 0

    values = [(
        rows, base["DISTINCT_ROWS"], reused, base["NP"] or 0, base["NI"] or 0,
        orphans("PERSON_ID", tables.people(spark, base_dir)),
        orphans("ITEM_ID", tables.items(spark, base_dir)),
    )]
    schema = (
        "ROWS BIGINT, DISTINCT_ROWS BIGINT, REUSED_IDS BIGINT, NULL_PERSON BIGINT, "
        "NULL_ITEM BIGINT, ORPHAN_PERSON BIGINT, ORPHAN_ITEM BIGINT"
    )
    return spark.createDataFrame(values, schema)


TRANSACTION_INTEGRITY_REPORT_SQL = """
WITH t AS (SELECT DISTINCT ID, PERSON_ID, ITEM_ID FROM txn_csv)
SELECT (SELECT count(*) FROM txn_csv)::BIGINT AS ROWS,
       (SELECT count(*) FROM t)::BIGINT AS DISTINCT_ROWS,
       (SELECT count(*) FROM (SELECT ID FROM t GROUP BY ID HAVING count(*) >= 2))::BIGINT AS REUSED_IDS,
       (SELECT count(*) FROM t WHERE PERSON_ID IS NULL OR PERSON_ID = '')::BIGINT AS NULL_PERSON,
       (SELECT count(*) FROM t WHERE ITEM_ID IS NULL OR ITEM_ID = '')::BIGINT AS NULL_ITEM,
       (SELECT count(*) FROM t WHERE PERSON_ID IS NOT NULL
          AND PERSON_ID NOT IN (SELECT ID FROM person_csv))::BIGINT AS ORPHAN_PERSON,
       (SELECT count(*) FROM t WHERE ITEM_ID IS NOT NULL
          AND ITEM_ID NOT IN (SELECT ID FROM item_csv))::BIGINT AS ORPHAN_ITEM
"""


# ---------------------------------------------------------------- people


def title_gender_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose title implies one gender and whose gender says the other."""
    df = tables.people(spark, base_dir)
    implied = gender_from_title("TITLE")
    given = normalise_gender("GENDER")
    known = given.isin("male", "female")
    return (
        df.where(implied.isNotNull() & known & (implied != given))
        .select("ID", "TITLE", "GENDER")
        .distinct()
    )


TITLE_GENDER_MISMATCH_SQL = f"""
WITH x AS (SELECT ID, TITLE, GENDER,
  CASE WHEN lower(trim(TITLE)) = 'mr' THEN 'male'
       WHEN lower(trim(TITLE)) IN ('mrs', 'ms', 'miss') THEN 'female' END AS implied,
  {normalise_gender_sql("GENDER")} AS given FROM person_csv)
SELECT DISTINCT ID, TITLE, GENDER FROM x
WHERE implied IS NOT NULL AND given IN ('male', 'female') AND implied <> given
"""


def name_token_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and people per number of space-separated name tokens."""
    return (
        tables.people(spark, base_dir)
        .withColumn("TOKENS", name_token_count("NAME"))
        .groupBy("TOKENS")
        .agg(F.count(F.lit(1)).alias("ROWS"), F.count_distinct("ID").alias("PEOPLE"))
    )


NAME_TOKEN_PROFILE_SQL = """
SELECT CASE WHEN NAME <> '' THEN len(string_split(NAME, ' '))::INTEGER END AS TOKENS,
       count(*)::BIGINT AS ROWS, count(DISTINCT ID)::BIGINT AS PEOPLE
FROM person_csv GROUP BY ALL
"""


def gender_values_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw gender spelling with its normalised value and frequency."""
    return (
        tables.people(spark, base_dir)
        .groupBy("GENDER")
        .agg(F.count(F.lit(1)).alias("ROWS"))
        .select("GENDER", normalise_gender("GENDER").alias("NORMALISED"), "ROWS")
    )


GENDER_VALUES_PROFILE_SQL = f"""
SELECT GENDER, {normalise_gender_sql("GENDER")} AS NORMALISED, count(*)::BIGINT AS ROWS
FROM person_csv GROUP BY GENDER
"""


def age_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose age parses as an integer outside 0 to 120."""
    age = lenient_int("AGE")
    return (
        tables.people(spark, base_dir)
        .select("ID", "AGE")
        .distinct()
        .withColumn("AGE_INT", age)
        .where(F.col("AGE_INT").isNotNull() & ~F.col("AGE_INT").between(0, 120))
    )


AGE_OUTLIERS_SQL = f"""
SELECT * FROM (SELECT DISTINCT ID, AGE, {lenient_int_sql("AGE")} AS AGE_INT FROM person_csv)
WHERE AGE_INT IS NOT NULL AND AGE_INT NOT BETWEEN 0 AND 120
"""


def uuid_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical version-4 UUID checks of the person and transaction key columns."""

    def stats(df: DataFrame, table: str, column: str) -> DataFrame:
        bad = F.col(column).isNotNull() & ~is_canonical_uuid(column)
        return df.agg(
            F.count(column).alias("CHECKED"),
            F.count(F.when(bad, 1)).alias("BAD"),
            F.min(F.when(bad, F.col(column))).alias("EXAMPLE"),
        ).select(F.lit(table).alias("TABLE_NAME"), F.lit(column).alias("COLUMN_NAME"), "*")

    txn = tables.transactions(spark, base_dir)
    return (
        stats(tables.people(spark, base_dir), "person_csv", "ID")
        .unionByName(stats(txn, "txn_csv", "ID"))
        .unionByName(stats(txn, "txn_csv", "PERSON_ID"))
    )


def _uuid_sql(table: str, column: str) -> str:
    ok = f"regexp_full_match({column}, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-4[0-9a-f]{{3}}-[89ab][0-9a-f]{{3}}-[0-9a-f]{{12}}')"
    return (
        f"SELECT '{table}' AS TABLE_NAME, '{column}' AS COLUMN_NAME, count({column})::BIGINT AS CHECKED, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND NOT {ok})::BIGINT AS BAD, "
        f"min({column}) FILTER (WHERE {column} IS NOT NULL AND NOT {ok}) AS EXAMPLE FROM {table}"
    )


UUID_FORMAT_CHECK_SQL = " UNION ALL ".join(
    [_uuid_sql("person_csv", "ID"), _uuid_sql("txn_csv", "ID"), _uuid_sql("txn_csv", "PERSON_ID")]
)


# ---------------------------------------------------------------- validation


def person_reject_reason() -> Column:
    """First failing check of a person row, or NULL for a clean row."""
    name = empty_as_null("NAME")
    age = lenient_int(empty_as_null("AGE"))
    gender = normalise_gender(empty_as_null("GENDER"))
    return (
        F.when(name.isNull(), F.lit("name"))
        .when(age.isNull() | ~age.between(0, 120), F.lit("age"))
        .when(gender.isNull() | ~gender.isin("male", "female"), F.lit("gender"))
    )


def load_checked(target: TableTarget, name: str, rows: DataFrame, reason: Column, load_columns) -> DataFrame:
    """Load the clean ``rows`` into table ``name`` and the others, with REASON, into ``<name>_quarantine``.

    Returns all rows with their REASON, NULL when clean.  They are checked and stored once.
    """
    checked = as_table(rows.withColumn("REASON", reason), f"checked-{name}")
    target.replace(name, load_columns(checked.where(F.col("REASON").isNull())))
    target.replace(f"{name}_quarantine", checked.where(F.col("REASON").isNotNull()))
    return checked


def people_quarantine(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every person row with the first check it fails, NULL when clean.

    Writes the tables ``people`` and ``people_quarantine`` under ``root``.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "people-quarantine"))
    people = tables.people(spark, base_dir)
    checked = load_checked(target, "people", people, person_reject_reason(), person_load_columns)
    return checked.select("ID", "SRC_FILE", "AGE", "REASON")


PEOPLE_QUARANTINE_SQL = f"""
WITH x AS (SELECT ID, SRC_FILE, AGE, NULLIF(NAME, '') AS n,
                  {lenient_int_sql("NULLIF(AGE, '')")} AS a,
                  {normalise_gender_sql("NULLIF(GENDER, '')")} AS g FROM person_csv)
SELECT ID, SRC_FILE, AGE,
       CASE WHEN n IS NULL THEN 'name'
            WHEN a IS NULL OR a NOT BETWEEN 0 AND 120 THEN 'age'
            WHEN g IS NULL OR g NOT IN ('male', 'female') THEN 'gender' END AS REASON
FROM x
"""


def item_reject_reason() -> Column:
    """'price' for an unusable price, else 'category' without one, else NULL."""
    price = lenient_float32(empty_as_null("PRICE"))
    bad_price = price.isNull() | F.isnan(price) | (F.abs(price) == float("inf")) | (price < 0)
    return (
        F.when(bad_price, F.lit("price"))
        .when(empty_as_null("CATEGORY").isNull(), F.lit("category"))
    )


def items_quarantine(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every item row with the reason it cannot be loaded, NULL when clean.

    Writes the tables ``items`` and ``items_quarantine`` under ``root``.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "items-quarantine"))
    items = tables.items(spark, base_dir)
    checked = load_checked(target, "items", items, item_reject_reason(), item_load_columns)
    return checked.select("ID", "SRC_FILE", "PRICE", "REASON")


ITEMS_QUARANTINE_SQL = f"""
WITH x AS (SELECT ID, SRC_FILE, PRICE, {lenient_float_sql("NULLIF(PRICE, '')")} AS p,
                  NULLIF(CATEGORY, '') AS c FROM item_csv)
SELECT ID, SRC_FILE, PRICE,
       CASE WHEN p IS NULL OR isnan(p) OR isinf(p) OR p < 0 THEN 'price'
            WHEN c IS NULL THEN 'category' END AS REASON
FROM x
"""
