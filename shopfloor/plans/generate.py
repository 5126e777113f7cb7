"""Generate a data set from the stored feeds, export CSV directories, cut samples.

``generate_dataset`` writes the three mutually consistent CSV directories
(``person/``, ``item/``, ``transaction/``) under one root: every key a
transaction uses resolves, every dimension row is used, and no row refers
to an entity introduced later.  The same seed gives the same files on any
cluster size.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null, name_concat, uuid_v4
from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.keyassign import assign_keys
from shopfloor.operators.lineage import materialise
from shopfloor.plans.feeds import new_seed
from shopfloor.plans.loads import load_dataset
from shopfloor.sources import feeds, tables
from shopfloor.sources.csv import (
    DEFAULT_ROWS_PER_FILE,
    ITEM_CSV_COLUMNS,
    PERSON_CSV_COLUMNS,
    TRANSACTION_CSV_COLUMNS,
    EmptyDirectoryError,
    read_csv_directory,
    string_schema,
    with_row_index,
    write_csv,
)
from shopfloor.sources.targets import FolderTarget, TableTarget
from shopfloor.sources.workspace import fresh_dir

log = logging.getLogger(__name__)

DEFAULT_SIZE = 3000
DEFAULT_SEED = "42"


def numbered(df: DataFrame, order: list[str], name: str) -> tuple[DataFrame, int]:
    """``df`` with a dense 0-based ordinal in ``order``, and its row count.

    A range-partitioned sort leaves partition k below partition k+1, so a
    per-partition count and running offsets number the rows without any
    single-task window.
    """
    return with_row_index(df.orderBy(*order), name)


def distinct_products(items: DataFrame) -> DataFrame:
    """Every product ID once, as the catalogue's first row of it has it."""
    first = items.groupBy("ID").agg(F.min(F.struct("SEQ", "CATEGORY", "PRICE")).alias("F"))
    return first.select("F.SEQ", "ID", "F.CATEGORY", "F.PRICE")


def generate_dataset(
    spark: SparkSession,
    persons: DataFrame,
    items: DataFrame,
    size: int = DEFAULT_SIZE,
    seed: str = DEFAULT_SEED,
    out_dir: str | None = None,
    max_rows: int = DEFAULT_ROWS_PER_FILE,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``size`` transactions over the feeds and write the three directories.

    ``persons`` are feed persons (PAGE_NO, FETCHED_AT, POS, TITLE,
    FIRST_NAME, LAST_NAME, AGE, GENDER), taken in feed order; when more
    people are introduced than the feed holds, attributes repeat from its
    start while every person still gets a fresh ID.  ``items`` are catalogue
    items (SEQ, ID, CATEGORY, PRICE) taken in SEQ order, each ID once.  Returns ROW_NO,
    ID, PERSON_ID, ITEM_ID of every transaction.
    """
    people_feed, n_people = numbered(persons, ["PAGE_NO", "FETCHED_AT", "POS"], "P_ORD")
    catalogue, n_items = numbered(distinct_products(items), ["SEQ"], "I_ORD")
    if size > 0 and n_people == 0:
        raise ValueError("the person feed holds no usable person")
    keys = materialise(assign_keys(spark, size, seed, n_items, partitions))

    catalogue_ids = bounded_broadcast(catalogue.select("I_ORD", F.col("ID").alias("ITEM_ID")))
    facts = keys.join(catalogue_ids, keys["ITEM_ORD"] == catalogue_ids["I_ORD"]).select(
        "ROW_NO",
        uuid_v4(seed, "transaction.id", F.col("ROW_NO")).alias("ID"),
        uuid_v4(seed, "person.id", F.col("PERSON_ORD")).alias("PERSON_ID"),
        "ITEM_ID",
    )
    people_dim, items_dim = dimension_rows(keys, people_feed, n_people, catalogue, seed)

    out_dir = out_dir or fresh_dir(spark, "generated")
    write_csv(people_dim.select(*PERSON_CSV_COLUMNS), f"{out_dir}/person", max_rows)
    write_csv(items_dim.select(*ITEM_CSV_COLUMNS), f"{out_dir}/item", max_rows)
    write_csv(facts.select(*TRANSACTION_CSV_COLUMNS), f"{out_dir}/transaction", max_rows)
    log.info("generated %d transactions under %s", size, out_dir)
    return facts


def dimension_rows(
    keys: DataFrame, people_feed: DataFrame, n_people: int, catalogue: DataFrame, seed: str
) -> tuple[DataFrame, DataFrame]:
    """The person and item rows written on first use, one per entity introduced.

    ``keys`` is an ``assign_keys`` result.  The n-th person introduced takes
    the attributes of feed row n modulo the feed size and the n-th item is
    catalogue row n, so the item table is a prefix of the catalogue and every
    row of either table is used by the transaction that introduced it.  Both
    keep ORD (the entity's 0-based introduction order) and FIRST_ROW (the
    ROW_NO of that transaction) beside the CSV columns.  The feed sides are
    bounded by the feeds, not by the generated size, and are broadcast only
    behind a size check.
    """
    feed_rows = bounded_broadcast(people_feed)
    new_people = keys.where("PERSON_NEW").select(
        F.col("PERSON_ORD").alias("ORD"), F.col("ROW_NO").alias("FIRST_ROW")
    )
    people_dim = new_people.join(
        feed_rows, F.pmod(new_people["ORD"], F.lit(max(n_people, 1))) == feed_rows["P_ORD"]
    ).select(
        "ORD",
        "FIRST_ROW",
        uuid_v4(seed, "person.id", F.col("ORD")).alias("ID"),
        "TITLE",
        name_concat("FIRST_NAME", "LAST_NAME").alias("NAME"),
        F.col("AGE").cast("string").alias("AGE"),
        "GENDER",
    )
    new_items = keys.where("ITEM_NEW").select(
        F.col("ITEM_ORD").alias("ORD"), F.col("ROW_NO").alias("FIRST_ROW")
    )
    item_rows = bounded_broadcast(catalogue)
    items_dim = new_items.join(item_rows, new_items["ORD"] == item_rows["I_ORD"]).select(
        "ORD", "FIRST_ROW", "ID", F.col("PRICE").cast("string").alias("PRICE"), "CATEGORY"
    )
    return people_dim, items_dim


def materialize_dimension(
    spark: SparkSession, base_dir: str, size: int | None = None, seed: str = DEFAULT_SEED
) -> DataFrame:
    """The person and item rows the generator writes on first use, as one table.

    Generates ``size`` transactions (by default as many as the transaction
    table holds) without writing files and returns TABLE ('person' or
    'item'), ORD, FIRST_ROW, ID and the CSV columns of both tables, NULL
    where a column belongs to the other table.
    """
    persons, items = feed_inputs(spark, base_dir, seed)
    if size is None:
        size = tables.transactions(spark, base_dir).count()
    people_feed, n_people = numbered(persons, ["PAGE_NO", "FETCHED_AT", "POS"], "P_ORD")
    catalogue, n_items = numbered(distinct_products(items), ["SEQ"], "I_ORD")
    if size > 0 and n_people == 0:
        raise ValueError("the person feed holds no usable person")
    keys = materialise(assign_keys(spark, size, seed, n_items))
    people_dim, items_dim = dimension_rows(keys, people_feed, n_people, catalogue, seed)
    return people_dim.withColumn("TABLE", F.lit("person")).unionByName(
        items_dim.withColumn("TABLE", F.lit("item")), allowMissingColumns=True
    ).select(
        "TABLE", "ORD", "FIRST_ROW", "ID", "TITLE", "NAME", "AGE", "GENDER", "PRICE", "CATEGORY"
    )


def feed_inputs(spark: SparkSession, base_dir: str, seed: str) -> tuple[DataFrame, DataFrame]:
    """Usable feed persons and catalogue items of a data set directory."""
    persons, _ = feeds.quarantine_person_pages(tables.person_pages(spark, base_dir), seed)
    items, _ = feeds.quarantine_products(tables.product_feed(spark, base_dir))
    return persons, items


def dataset_generate(
    spark: SparkSession, base_dir: str, size: int = DEFAULT_SIZE, seed: str = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Generate ``size`` transactions from the stored feeds into fresh CSV directories."""
    persons, items = feed_inputs(spark, base_dir, seed)
    return generate_dataset(spark, persons, items, size, seed, out_dir)


def generate_and_load(
    spark: SparkSession,
    base_dir: str,
    size: int = DEFAULT_SIZE,
    seed: str = DEFAULT_SEED,
    root: str | None = None,
    target: TableTarget | None = None,
) -> DataFrame:
    """Generate a data set and, only if that succeeds, load it into the three tables."""
    root = root or fresh_dir(spark, "generate-and-load")
    data_dir = f"{root}/data"
    dataset_generate(spark, base_dir, size, seed, data_dir)
    return load_dataset(spark, data_dir, target or FolderTarget(spark, f"{root}/db"))


# ---------------------------------------------------------------- exports


def _read_back(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """The rows of an export as strings; none when the export had none to write."""
    try:
        return read_csv_directory(spark, out_dir, columns, check_header=True, spans_lines=True)
    except EmptyDirectoryError:
        return spark.createDataFrame([], string_schema(columns))


def export_persons(persons: DataFrame, out_dir: str, max_rows: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Write feed persons as person CSV rows: ID, TITLE, NAME, AGE, GENDER as text."""
    rows = persons.select(
        "ID", "TITLE", name_concat("FIRST_NAME", "LAST_NAME").alias("NAME"),
        F.col("AGE").cast("string").alias("AGE"), "GENDER",
    )
    write_csv(rows, out_dir, max_rows)


def person_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the usable feed persons and read the files back, with each row's source."""
    persons, _ = feeds.quarantine_person_pages(tables.person_pages(spark, base_dir), new_seed())
    persons = materialise(persons)
    out_dir = out_dir or fresh_dir(spark, "person-export")
    export_persons(persons, out_dir)
    back = _read_back(spark, out_dir, PERSON_CSV_COLUMNS)
    source = persons.select(F.col("ID").alias("_id"), "PAGE_NO", "FETCHED_AT", "POS")
    return back.join(source, back["ID"] == source["_id"]).select(
        "PAGE_NO", "FETCHED_AT", "POS", *PERSON_CSV_COLUMNS
    )


def export_items(items: DataFrame, out_dir: str, max_rows: int = DEFAULT_ROWS_PER_FILE) -> None:
    """Write catalogue items as item CSV rows: ID, PRICE ('1.0'), CATEGORY."""
    rows = items.select("ID", F.col("PRICE").cast("string").alias("PRICE"), "CATEGORY")
    write_csv(rows, out_dir, max_rows)


def item_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the catalogue's items and read the files back, with each row's SEQ.

    Read-back rows carry no SEQ, so rows are matched to their sources on
    (ID, CATEGORY) and their rank among equal rows; equal rows are
    interchangeable, so the pairing is exact as a multiset.
    """
    items, _ = feeds.quarantine_products(tables.product_feed(spark, base_dir))
    out_dir = out_dir or fresh_dir(spark, "item-export")
    export_items(items, out_dir)
    back = _read_back(spark, out_dir, ITEM_CSV_COLUMNS)
    rank_back = F.row_number().over(
        Window.partitionBy("ID", "CATEGORY").orderBy("PRICE")
    )
    source = items.select(
        F.col("ID").alias("S_ID"), empty_as_null("CATEGORY").alias("S_CAT"), "SEQ",
        F.row_number().over(
            Window.partitionBy(
                "ID", empty_as_null("CATEGORY")).orderBy("SEQ")
        ).alias("S_RANK"),
    )
    back = back.withColumn("_rank", rank_back)
    joined = back.join(
        source,
        back["ID"].eqNullSafe(source["S_ID"])
        & back["CATEGORY"].eqNullSafe(source["S_CAT"])
        & (back["_rank"] == source["S_RANK"]),
    )
    return joined.select("SEQ", "ID", "PRICE", "CATEGORY")


ITEM_EXPORT_SQL = """
SELECT seq AS SEQ, id AS ID, '1.0' AS PRICE, nullif(split_part(categories, ',', 1), '') AS CATEGORY
FROM product_feed
WHERE coalesce(list_contains(facets.country, 'united kingdom')
               AND list_contains(facets.category, 'groceries'), false)
  AND id IS NOT NULL AND categories IS NOT NULL
"""


def transaction_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the transaction rows as capped CSV files and read them back."""
    rows = tables.transactions(spark, base_dir).select(*TRANSACTION_CSV_COLUMNS)
    out_dir = out_dir or fresh_dir(spark, "transaction-export")
    write_csv(rows, out_dir)
    return _read_back(spark, out_dir, TRANSACTION_CSV_COLUMNS)


TRANSACTION_EXPORT_SQL = "SELECT ID, PERSON_ID, ITEM_ID FROM txn_csv"


# ---------------------------------------------------------------- sampling


def keep_buyer(person_id: str, fraction: float, seed: str):
    """True for a buyer kept with probability ``fraction``, decided by a seeded hash."""
    h = F.pmod(F.xxhash64(F.lit(f"sample:{seed}"), F.col(person_id)), F.lit(1 << 52))
    return h.cast("double") / float(1 << 52) < F.lit(fraction)


def dataset_subsample(
    spark: SparkSession,
    base_dir: str,
    fraction: float = 0.1,
    seed: str = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """A referentially consistent sample: sampled buyers with all their purchases.

    Each buyer is kept or not by a hash of its ID and the seed, so every row
    of a buyer decides the same way without grouping them; kept people rows
    and the item rows the kept purchases use are written beside the sample.
    """
    txn = tables.transactions(spark, base_dir)
    kept = (
        txn.select("ID", "PERSON_ID", "ITEM_ID")
        .where(F.col("PERSON_ID").isNotNull() & keep_buyer("PERSON_ID", fraction, seed))
        .distinct()
    )
    kept = materialise(kept)
    out_dir = out_dir or fresh_dir(spark, "subsample")
    kept.write.mode("errorifexists").parquet(f"{out_dir}/transactions")
    people = tables.people(spark, base_dir)
    people.where(keep_buyer("ID", fraction, seed)).join(
        kept.select(F.col("PERSON_ID").alias("ID")).distinct(), "ID", "left_semi"
    ).write.mode("errorifexists").parquet(f"{out_dir}/people")
    used_items = bounded_broadcast(kept.select(F.col("ITEM_ID").alias("ID")).distinct())
    tables.items(spark, base_dir).join(used_items, "ID", "left_semi").write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/items")
    return kept

