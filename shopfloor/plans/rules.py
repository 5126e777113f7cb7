"""Single-rule jobs: each applies one rule of the data set to a whole table.

They show a rule's result beside its input, for checking a rule on real
data before a load or a generation run depends on it: the load
transforms, the name split and join, the lenient casts, the feed filters and
page check, the parsed feed fields, surrogate keys and the generator's key
assignment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import (
    empty_as_null,
    first_category,
    lenient_float32,
    lenient_int,
    name_concat,
    name_token,
    uuid_v4,
)
from shopfloor.operators.keyassign import assign_keys
from shopfloor.operators.versions import (
    distinct_purchases,
    item_load_columns,
    person_load_columns,
    transaction_load_columns,
)
from shopfloor.plans.feeds import new_seed
from shopfloor.plans.sql_common import (
    ITEMS_LOAD_COLUMNS,
    PEOPLE_LOAD_COLUMNS,
    lenient_float_sql,
    lenient_int_sql,
)
from shopfloor.sources import feeds, tables

GENERATOR_SEED = "42"


# ---------------------------------------------------------------- load transforms


def people_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """The people load's transform over every person row."""
    return person_load_columns(tables.people(spark, base_dir))


PEOPLE_TRANSFORM_SQL = f"SELECT {PEOPLE_LOAD_COLUMNS} FROM person_csv"


def items_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """The items load's transform over every item row."""
    return item_load_columns(tables.items(spark, base_dir))


ITEMS_TRANSFORM_SQL = f"SELECT {ITEMS_LOAD_COLUMNS} FROM item_csv"


def transactions_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """The transactions load's transform: values unchanged, empty fields NULL."""
    return transaction_load_columns(tables.transactions(spark, base_dir))


TRANSACTIONS_TRANSFORM_SQL = (
    "SELECT NULLIF(ID, '') AS ID, NULLIF(PERSON_ID, '') AS PERSON_ID, "
    "NULLIF(ITEM_ID, '') AS ITEM_ID FROM txn_csv"
)


# ---------------------------------------------------------------- column rules


def name_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person row's NAME with its first and second space-separated tokens."""
    name = empty_as_null("NAME")
    return tables.people(spark, base_dir).select(
        "ID", "NAME", name_token(name, 0).alias("FIRST_NAME"), name_token(name, 1).alias("LAST_NAME")
    )


NAME_SPLIT_SQL = """
SELECT ID, NAME, string_split(NULLIF(NAME, ''), ' ')[1] AS FIRST_NAME,
       string_split(NULLIF(NAME, ''), ' ')[2] AS LAST_NAME FROM person_csv
"""


def cast_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every person row's AGE text with the integer the load makes of it."""
    return tables.people(spark, base_dir).select(
        "ID", "AGE", lenient_int(empty_as_null("AGE")).alias("AGE_INT")
    )


CAST_INT_SQL = "SELECT ID, AGE, " + lenient_int_sql("NULLIF(AGE, '')") + " AS AGE_INT FROM person_csv"


def cast_float(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item row's PRICE text with the 32-bit float the load makes of it."""
    return tables.items(spark, base_dir).select(
        "ID", "PRICE", lenient_float32(empty_as_null("PRICE")).alias("PRICE_FLOAT")
    )


CAST_FLOAT_SQL = (
    "SELECT ID, PRICE, " + lenient_float_sql("NULLIF(PRICE, '')") + " AS PRICE_FLOAT FROM item_csv"
)


def first_category_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalogue product's categories with the first category taken from them."""
    return tables.product_feed(spark, base_dir).select(
        F.col("seq").alias("SEQ"), F.col("categories").alias("CATEGORIES"),
        first_category("categories").alias("FIRST_CATEGORY"),
    )


FIRST_CATEGORY_SQL = """
SELECT seq AS SEQ, categories AS CATEGORIES, split_part(categories, ',', 1) AS FIRST_CATEGORY
FROM product_feed
"""


def name_concat_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable feed persons with first and last name joined as the person files write them."""
    persons, _ = feeds.quarantine_person_pages(tables.person_pages(spark, base_dir), "names")
    return persons.select(
        "PAGE_NO", "FETCHED_AT", "POS", "FIRST_NAME", "LAST_NAME",
        name_concat("FIRST_NAME", "LAST_NAME").alias("NAME"),
    )


# ---------------------------------------------------------------- feed rules


def _elements(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = feeds.parsed_pages(feeds.distinct_fetches(tables.person_pages(spark, base_dir)))
    return feeds.page_persons(parsed.where(F.col("PAGE_REASON").isNull()))


def json_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fields read from every person element of the good pages, complete or not."""
    p = F.col("P")
    return _elements(spark, base_dir).select(
        F.col("page_no").alias("PAGE_NO"), F.col("fetched_at").alias("FETCHED_AT"),
        F.col("POS").cast("int").alias("POS"),
        p["name"]["title"].alias("TITLE"), p["name"]["first"].alias("FIRST"),
        p["name"]["last"].alias("LAST"), p["dob"]["age"].alias("AGE"),
        p["gender"].alias("GENDER"), p["nat"].alias("NAT"),
        feeds.person_complete(p).alias("COMPLETE"),
    )


def nationality_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person elements of the good pages that the nationality filter keeps."""
    return json_fields(spark, base_dir).where(F.lower("NAT") == feeds.DEFAULT_NATIONALITY)


def page_status_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored fetch with the reason it fails the page check, NULL when good."""
    parsed = feeds.parsed_pages(tables.person_pages(spark, base_dir))
    return parsed.select(
        F.col("page_no").alias("PAGE_NO"), F.col("fetched_at").alias("FETCHED_AT"),
        F.col("status").alias("STATUS"), F.col("PAGE_REASON").alias("REASON"),
    )


PAGE_STATUS_CHECK_SQL = """
SELECT page_no AS PAGE_NO, fetched_at AS FETCHED_AT, status AS STATUS,
       CASE WHEN status NOT BETWEEN 200 AND 299 THEN 'status'
            WHEN NOT coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                 AND json_type(CASE WHEN json_valid(body) THEN body END, '$.results') = 'ARRAY', false)
            THEN 'body' END AS REASON
FROM person_pages
"""


def facet_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue products that the country and category facet filter keeps."""
    return tables.product_feed(spark, base_dir).where(feeds.facet_match()).select(
        F.col("seq").alias("SEQ"), F.col("id").alias("ID"), F.col("categories").alias("CATEGORIES")
    )


FACET_FILTER_SQL = """
SELECT seq AS SEQ, id AS ID, categories AS CATEGORIES FROM product_feed
WHERE coalesce(list_contains(facets.country, 'united kingdom')
               AND list_contains(facets.category, 'groceries'), false)
"""


# ---------------------------------------------------------------- keys


def uuid_key(spark: SparkSession, base_dir: str, seed: str | None = None) -> DataFrame:
    """A fresh version-4 surrogate key for every distinct transaction."""
    seed = seed or new_seed()
    return distinct_purchases(tables.transactions(spark, base_dir)).withColumn(
        "KEY", uuid_v4(seed, "transaction.key", F.col("ID"), F.col("PERSON_ID"), F.col("ITEM_ID"))
    )


def _generator_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The key assignment for as many rows as the transaction table holds."""
    size = tables.transactions(spark, base_dir).count()
    items, _ = feeds.quarantine_products(tables.product_feed(spark, base_dir))
    return assign_keys(spark, size, GENERATOR_SEED, items.count())


def assign_person_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which person each generated row uses: a new one or an earlier one."""
    return _generator_keys(spark, base_dir).select("ROW_NO", "PERSON_ORD", "PERSON_NEW")


def assign_item_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which item each generated row uses, new items only while the catalogue lasts."""
    return _generator_keys(spark, base_dir).select("ROW_NO", "ITEM_ORD", "ITEM_NEW")


def sample_existing_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The generated rows that reuse an earlier person or item, with the one they picked."""
    keys = _generator_keys(spark, base_dir)
    return keys.where(~F.col("PERSON_NEW") | ~F.col("ITEM_NEW")).select(
        "ROW_NO",
        F.when(~F.col("PERSON_NEW"), F.col("PERSON_ORD")).alias("PERSON_ORD"),
        F.when(~F.col("ITEM_NEW"), F.col("ITEM_ORD")).alias("ITEM_ORD"),
    )


def _keys_sql(entity: str, one_in: int, cap_sql: str | None) -> str:
    h = "('0x' || substr(md5('42:{s}:' || i), 1, 15))::BIGINT"
    pool = f"least(cnt, {cap_sql})" if cap_sql else "cnt"
    new = f"w AND cnt <= {cap_sql}" if cap_sql else "w"
    return f"""
WITH r AS (SELECT range AS i FROM range((SELECT count(*) FROM txn_csv))),
h AS (SELECT i, (i = 0 OR {h.format(s=entity + '.new')} % {one_in} = 0) AS w,
             {h.format(s=entity + '.pick')} AS pick FROM r),
c AS (SELECT *, sum(w::INTEGER) OVER (ORDER BY i ROWS UNBOUNDED PRECEDING) AS cnt FROM h)
SELECT i AS ROW_NO, CASE WHEN {new} THEN cnt - 1 ELSE pick % {pool} END AS ORD, {new} AS NEW FROM c"""


_CATALOGUE_SIZE_SQL = """(SELECT count(*) FROM product_feed
  WHERE coalesce(list_contains(facets.country, 'united kingdom')
                 AND list_contains(facets.category, 'groceries'), false)
    AND id IS NOT NULL AND categories IS NOT NULL)"""

ASSIGN_PERSON_KEYS_SQL = (
    f"SELECT ROW_NO, ORD AS PERSON_ORD, NEW AS PERSON_NEW FROM ({_keys_sql('person', 5, None)})"
)
ASSIGN_ITEM_KEYS_SQL = (
    f"SELECT ROW_NO, ORD AS ITEM_ORD, NEW AS ITEM_NEW FROM ({_keys_sql('item', 10, _CATALOGUE_SIZE_SQL)})"
)
SAMPLE_EXISTING_KEYS_SQL = f"""
SELECT p.ROW_NO, CASE WHEN NOT p.NEW THEN p.ORD END AS PERSON_ORD,
       CASE WHEN NOT q.NEW THEN q.ORD END AS ITEM_ORD
FROM ({_keys_sql('person', 5, None)}) p JOIN ({_keys_sql('item', 10, _CATALOGUE_SIZE_SQL)}) q USING (ROW_NO)
WHERE NOT p.NEW OR NOT q.NEW
"""
