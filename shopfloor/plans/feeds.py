"""Jobs and reports over the stored person feed and product catalogue."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import first_category
from shopfloor.operators.lineage import as_table
from shopfloor.sources import feeds, tables
from shopfloor.sources.targets import FolderTarget
from shopfloor.sources.workspace import fresh_dir


def new_seed() -> str:
    """A fresh seed, so each run hands out new keys."""
    return secrets.token_hex(8)


# ---------------------------------------------------------------- person feed


def person_feed_quarantine(
    spark: SparkSession, base_dir: str, seed: str | None = None, root: str | None = None
) -> DataFrame:
    """Good persons of the stored feed; failed pages and incomplete persons set aside.

    Writes the tables ``persons`` and ``persons_quarantine`` under ``root`` and returns the persons.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "person-feed"))
    checked = as_table(feeds.checked_persons(tables.person_pages(spark, base_dir)), "checked-persons")
    persons, quarantine = feeds.split_persons(checked, seed or new_seed())
    target.replace("persons", persons)
    target.replace("persons_quarantine", quarantine)
    return target.read("persons")


def person_feed_ingest(spark: SparkSession, base_dir: str, seed: str | None = None) -> DataFrame:
    """Persons of the pages of generator runs, failing on any bad page or incomplete person."""
    return feeds.ingest_person_pages(tables.run_pages(spark, base_dir), seed or new_seed())


# Bodies that are valid JSON, NULL otherwise (DuckDB does not short-circuit).
_JSON_BODY_SQL = "CASE WHEN json_valid(body) THEN body END"

_GOOD_PAGES_SQL = f"""
pj AS (SELECT * REPLACE ({_JSON_BODY_SQL} AS body)
       FROM (SELECT DISTINCT ON (page_no, fetched_at) * FROM person_pages)),
good AS (SELECT * FROM pj
         WHERE status BETWEEN 200 AND 299 AND coalesce(json_type(body) = 'OBJECT'
           AND json_type(body, '$.results') = 'ARRAY', false)),
el AS (SELECT page_no, fetched_at, i AS pos, json_extract(body, '$.results[' || i || ']') AS e
       FROM (SELECT *, unnest(range(json_array_length(body, '$.results')::BIGINT)) AS i FROM good))"""

_COMPLETE_SQL = """json_extract_string(e, '$.name.title') IS NOT NULL
  AND json_extract_string(e, '$.name.first') IS NOT NULL
  AND json_extract_string(e, '$.name.last') IS NOT NULL
  AND json_extract_string(e, '$.gender') IS NOT NULL
  AND coalesce(json_type(e, '$.dob.age') IN ('UBIGINT', 'BIGINT'), false)"""

# Every column of the kept persons except the random ID.
PERSON_FEED_PERSONS_SQL = f"""
WITH {_GOOD_PAGES_SQL}
SELECT page_no AS PAGE_NO, fetched_at AS FETCHED_AT, pos::INTEGER AS POS,
       json_extract_string(e, '$.name.title') AS TITLE,
       json_extract_string(e, '$.name.first') AS FIRST_NAME,
       json_extract_string(e, '$.name.last') AS LAST_NAME,
       json_extract_string(e, '$.dob.age')::INTEGER AS AGE,
       json_extract_string(e, '$.gender') AS GENDER
FROM el WHERE {_COMPLETE_SQL} AND lower(json_extract_string(e, '$.nat')) = 'gb'
"""


def page_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored responses per HTTP status: rows, pages, parsed bodies, results."""
    parsed = feeds.parsed_pages(tables.person_pages(spark, base_dir))
    return parsed.groupBy(F.col("status").alias("STATUS")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct("page_no").alias("PAGES"),
        F.count("RESULTS").alias("PARSED"),
        F.coalesce(F.sum(F.array_size("RESULTS")), F.lit(0)).cast("bigint").alias("RESULTS"),
    )


PAGE_STATUS_REPORT_SQL = f"""
WITH j AS (SELECT status, page_no, {_JSON_BODY_SQL} AS body FROM person_pages),
p AS (SELECT status, page_no, coalesce(json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY', false) AS ok, body FROM j)
SELECT status AS STATUS, count(*)::BIGINT AS ROWS, count(DISTINCT page_no)::BIGINT AS PAGES,
       count(*) FILTER (WHERE ok)::BIGINT AS PARSED,
       coalesce(sum(CASE WHEN ok THEN json_array_length(body, '$.results') END), 0)::BIGINT AS RESULTS
FROM p GROUP BY status
"""


def page_refetch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages fetched more than once, with the statuses of their fetches in time order."""
    fetches = feeds.distinct_fetches(tables.person_pages(spark, base_dir))
    return (
        fetches.groupBy(F.col("page_no").alias("PAGE_NO"))
        .agg(
            F.count(F.lit(1)).alias("FETCHES"),
            F.sort_array(F.collect_list(F.struct("fetched_at", "status"))).alias("_f"),
            F.max_by("status", "fetched_at").alias("FINAL_STATUS"),
        )
        .where(F.col("FETCHES") >= 2)
        .select("PAGE_NO", "FETCHES", F.col("_f.status").alias("STATUSES"), "FINAL_STATUS")
    )


PAGE_REFETCH_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (page_no, fetched_at) page_no, fetched_at, status FROM person_pages)
SELECT page_no AS PAGE_NO, count(*)::BIGINT AS FETCHES, list(status ORDER BY fetched_at) AS STATUSES,
       arg_max(status, fetched_at) AS FINAL_STATUS
FROM f GROUP BY page_no HAVING count(*) >= 2
"""


def nationality_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed persons of good pages by nationality as delivered, and what the filter keeps."""
    parsed = feeds.parsed_pages(feeds.distinct_fetches(tables.person_pages(spark, base_dir)))
    elements = feeds.page_persons(parsed.where(F.col("PAGE_REASON").isNull()))
    nat = F.col("P")["nat"]
    return (
        elements.groupBy(nat.alias("NAT"))
        .agg(F.count(F.lit(1)).alias("PERSONS"))
        .select(
            "NAT", "PERSONS",
            F.coalesce(F.lower("NAT") == feeds.DEFAULT_NATIONALITY, F.lit(False)).alias("KEPT"),
        )
    )


NATIONALITY_MIX_SQL = f"""
WITH {_GOOD_PAGES_SQL}
SELECT json_extract_string(e, '$.nat') AS NAT, count(*)::BIGINT AS PERSONS,
       coalesce(lower(json_extract_string(e, '$.nat')) = 'gb', false) AS KEPT
FROM el GROUP BY 1
"""


def feed_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable feed persons by gender and ten-year age band, with their mean age."""
    persons, _ = feeds.quarantine_person_pages(tables.person_pages(spark, base_dir), "profile")
    band = (F.floor(F.col("AGE") / 10) * 10).cast("int")
    return persons.groupBy("GENDER", band.alias("AGE_BAND")).agg(
        F.count(F.lit(1)).alias("PERSONS"), F.avg("AGE").alias("MEAN_AGE")
    )


FEED_AGE_PROFILE_SQL = f"""
WITH p AS ({PERSON_FEED_PERSONS_SQL})
SELECT GENDER, (floor(AGE / 10) * 10)::INTEGER AS AGE_BAND, count(*)::BIGINT AS PERSONS,
       avg(AGE)::DOUBLE AS MEAN_AGE
FROM p GROUP BY ALL
"""


# ---------------------------------------------------------------- catalogue


def item_feed_quarantine(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Matching catalogue products as items; ones without id or categories set aside.

    Writes the tables ``products`` and ``products_quarantine`` under ``root`` and returns the products.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "item-feed"))
    products, quarantine = feeds.quarantine_products(tables.product_feed(spark, base_dir))
    target.replace("products", products)
    target.replace("products_quarantine", quarantine)
    return target.read("products")


def item_feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching products of generator runs as items, failing on one without id or categories."""
    return feeds.ingest_products(tables.run_products(spark, base_dir))


_MATCH_SQL = (
    "coalesce(list_contains(facets.country, 'united kingdom') "
    "AND list_contains(facets.category, 'groceries'), false)"
)

ITEM_FEED_QUARANTINE_SQL = f"""
SELECT seq AS SEQ, id AS ID, split_part(categories, ',', 1) AS CATEGORY, 1.0::DOUBLE AS PRICE
FROM product_feed WHERE {_MATCH_SQL} AND id IS NOT NULL AND categories IS NOT NULL
"""

ITEM_FEED_INGEST_SQL = f"""
SELECT seq AS SEQ, id AS ID, split_part(categories, ',', 1) AS CATEGORY, 1.0::DOUBLE AS PRICE
FROM run_products WHERE {_MATCH_SQL}
"""


def product_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product ids the catalogue lists more than once."""
    return (
        tables.product_feed(spark, base_dir)
        .where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("ID"))
        .agg(
            F.count(F.lit(1)).alias("COPIES"),
            F.min("seq").alias("FIRST_SEQ"),
            F.max("seq").alias("LAST_SEQ"),
            F.count_distinct("categories").alias("CATEGORY_VARIANTS"),
        )
        .where(F.col("COPIES") >= 2)
    )


PRODUCT_DUPLICATE_IDS_SQL = """
SELECT id AS ID, count(*)::BIGINT AS COPIES, min(seq) AS FIRST_SEQ, max(seq) AS LAST_SEQ,
       count(DISTINCT categories)::BIGINT AS CATEGORY_VARIANTS
FROM product_feed WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """First categories across the catalogue, with products and matching products."""
    products = tables.product_feed(spark, base_dir).where(F.col("categories").isNotNull())
    return products.groupBy(first_category("categories").alias("CATEGORY")).agg(
        F.count(F.lit(1)).alias("PRODUCTS"),
        F.count(F.when(feeds.facet_match(), 1)).alias("MATCHING"),
    )


CATEGORY_VOCABULARY_SQL = f"""
SELECT split_part(categories, ',', 1) AS CATEGORY, count(*)::BIGINT AS PRODUCTS,
       count(*) FILTER (WHERE {_MATCH_SQL})::BIGINT AS MATCHING
FROM product_feed WHERE categories IS NOT NULL GROUP BY 1
"""


def latest_catalogue_items(products: DataFrame) -> DataFrame:
    """One item per matching product id: the listing with the greatest seq."""
    candidates = products.where(feeds.facet_match() & F.col("id").isNotNull())
    latest = candidates.groupBy(F.col("id").alias("ID")).agg(
        F.max(F.struct("seq", "categories")).alias("_l")
    )
    return latest.select(
        "ID",
        F.col("_l.seq").alias("SEQ"),
        first_category(F.col("_l.categories")).alias("CATEGORY"),
        F.lit(feeds.CONSTANT_PRICE).alias("PRICE"),
    )


ITEM_CATALOGUE_REFRESH_SQL = f"""
SELECT ID, SEQ, CATEGORY, PRICE FROM (
  SELECT id AS ID, seq AS SEQ, split_part(categories, ',', 1) AS CATEGORY, 1.0::DOUBLE AS PRICE,
         row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM product_feed WHERE {_MATCH_SQL} AND id IS NOT NULL)
WHERE rn = 1
"""
