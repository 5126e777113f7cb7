"""Load jobs: CSV directories into the people, items and transactions tables.

Each load is one scan of a directory, a projection (split NAME, cast AGE or
PRICE, empty fields to NULL) and one write.  Nothing shuffles: a load runs
as parallel file splits straight into the target.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null, lenient_float32, lenient_int
from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.versions import (
    PERSON_VERSION_ORDER,
    item_load_columns,
    person_load_columns,
    transaction_load_columns,
)
from shopfloor.plans.feeds import latest_catalogue_items
from shopfloor.plans.sql_common import (
    CURRENT_PERSON_CTE,
    PEOPLE_LOAD_COLUMNS,
    lenient_float_sql,
    lenient_int_sql,
)
from shopfloor.sources import tables
from shopfloor.sources.csv import (
    ITEM_CSV_COLUMNS,
    PERSON_CSV_COLUMNS,
    TRANSACTION_CSV_COLUMNS,
    read_csv_directory,
)
from shopfloor.sources.targets import FolderTarget, TableTarget, merge_latest
from shopfloor.sources.workspace import fresh_dir

log = logging.getLogger(__name__)

PEOPLE, ITEMS, TRANSACTIONS = "people", "items", "transactions"

# The data set's directory for each target table, in load order.
LOAD_ORDER = [(PEOPLE, "person"), (ITEMS, "item"), (TRANSACTIONS, "transaction")]

# Person files from this instant on are appended to what older ones left.
APPEND_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

_COLUMNS = {"person": PERSON_CSV_COLUMNS, "item": ITEM_CSV_COLUMNS, "transaction": TRANSACTION_CSV_COLUMNS}
_TRANSFORM = {
    "person": person_load_columns,
    "item": item_load_columns,
    "transaction": transaction_load_columns,
}


def read_directory(spark: SparkSession, directory: str, kind: str, with_file_facts: bool = False) -> DataFrame:
    """Rows of a person, item or transaction directory, header names checked."""
    return read_csv_directory(
        spark, directory, _COLUMNS[kind], check_header=True, with_file_facts=with_file_facts, spans_lines=True
    )


def transformed(spark: SparkSession, directory: str, kind: str) -> DataFrame:
    """The rows a load of ``directory`` writes."""
    return _TRANSFORM[kind](read_directory(spark, directory, kind))


def load_people(spark: SparkSession, person_dir: str, target: TableTarget) -> None:
    """Replace ``people`` with the person directory: NAME split, AGE cast."""
    target.replace(PEOPLE, transformed(spark, person_dir, "person"))


def load_items(spark: SparkSession, item_dir: str, target: TableTarget) -> None:
    """Replace ``items`` with the item directory: PRICE cast to a 32-bit float."""
    target.replace(ITEMS, transformed(spark, item_dir, "item"))


def load_transactions(spark: SparkSession, txn_dir: str, target: TableTarget) -> None:
    """Replace ``transactions`` with the transaction directory, values unchanged."""
    target.replace(TRANSACTIONS, transformed(spark, txn_dir, "transaction"))


def _report(spark: SparkSession, target: TableTarget) -> DataFrame:
    rows = [(name, target.read(name).count()) for name, _ in LOAD_ORDER]
    return spark.createDataFrame(rows, "TABLE_NAME STRING, ROW_COUNT BIGINT")


def load_dataset(spark: SparkSession, data_dir: str, target: TableTarget) -> DataFrame:
    """Full refresh of people, items and transactions from ``data_dir``.

    All three inputs are read and written before the first table changes:
    on a ``FolderTarget`` the three new versions are staged and then made
    visible in load order; elsewhere every input is counted first.  Nothing
    spans the three commits, so a failure after the first leaves the
    earlier tables replaced.  Returns the row count of each table.
    """
    start = time.perf_counter()
    inputs = [(name, transformed(spark, f"{data_dir}/{kind}", kind)) for name, kind in LOAD_ORDER]
    if isinstance(target, FolderTarget):
        staged = [target.stage(name, df) for name, df in inputs]
        for version in staged:
            target.commit(version, "replace")
    else:
        for _, df in inputs:
            df.count()
        for name, df in inputs:
            target.replace(name, df)
    log.info("loaded %s in %.1f s", data_dir, time.perf_counter() - start)
    return _report(spark, target)


def load_dataset_resumable(
    spark: SparkSession, data_dir: str, target: FolderTarget, run: str
) -> DataFrame:
    """Full refresh that a restart with the same ``run`` finishes where it stopped.

    Each table's replace is all-or-nothing and records ``run`` in the
    table's log; a restart skips tables already committed by this run.
    """
    for name, kind in LOAD_ORDER:
        if target.committed_by(name, run):
            log.info("%s already loaded by run %s", name, run)
            continue
        target.replace(name, transformed(spark, f"{data_dir}/{kind}", kind), run=run)
    return _report(spark, target)


def load_people_in_two_batches(
    spark: SparkSession, person_dir: str, target: TableTarget, cutoff: dt.datetime
) -> None:
    """Files modified before ``cutoff`` replace ``people``; newer files are appended.

    ``cutoff`` should carry a time zone; a naive value is taken as UTC.
    """
    append_newer_people(read_directory(spark, person_dir, "person", with_file_facts=True), target, cutoff)


def append_newer_people(rows: DataFrame, target: TableTarget, cutoff: dt.datetime) -> None:
    """Person rows with a FILE_TIME before ``cutoff`` replace ``people``; the others are appended."""
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
    older = F.col("FILE_TIME") < F.lit(cutoff)
    target.replace(PEOPLE, person_load_columns(rows.where(older)))
    target.append(PEOPLE, person_load_columns(rows.where(~older)))


def load_items_if_absent(spark: SparkSession, item_dir: str, target: TableTarget) -> bool:
    """Create ``items`` from the item directory only when it does not exist yet."""
    return target.create_if_absent(ITEMS, transformed(spark, item_dir, "item"))


def upsert_people(spark: SparkSession, person_dir: str, target: TableTarget, name: str = PEOPLE) -> None:
    """Merge the person directory into ``name`` keyed by ID; the latest file wins.

    The stored rows keep their raw text and file facts so that a later merge
    compares versions by the same rule: latest FILE_TIME, then SRC_FILE,
    then AGE, NAME, TITLE, GENDER as text.
    """
    rows = read_directory(spark, person_dir, "person", with_file_facts=True)
    updates = rows.select("ID", *PERSON_VERSION_ORDER)
    merge_latest(target, name, updates, "ID", PERSON_VERSION_ORDER)


def upserted_people(target: TableTarget, name: str = PEOPLE) -> DataFrame:
    """The merged people table with the load's columns and the kept row's FILE_TIME."""
    return person_load_columns(target.read(name), keep=["FILE_TIME"])


def load_transactions_incrementally(
    spark: SparkSession, txn_dir: str, target: TableTarget, name: str = TRANSACTIONS
) -> None:
    """Append the transaction files not loaded before, each whole and once.

    Loaded files are known from the SRC_FILE column of the table itself, so
    the record of what is loaded and the rows commit together.  A run that
    stops before its commit leaves nothing visible and the next run loads
    those files again; a file copied under a new name is a new file.
    """
    append_new_files(read_directory(spark, txn_dir, "transaction", with_file_facts=True), target, name)


def append_new_files(rows: DataFrame, target: TableTarget, name: str = TRANSACTIONS) -> None:
    """Append the transaction rows whose SRC_FILE table ``name`` does not hold yet."""
    incoming = rows.select(
        *[empty_as_null(c).alias(c) for c in TRANSACTION_CSV_COLUMNS], "SRC_FILE"
    )
    if target.exists(name):
        loaded = bounded_broadcast(target.read(name).select("SRC_FILE").distinct())
        incoming = incoming.join(loaded, "SRC_FILE", "left_anti").select(
            *TRANSACTION_CSV_COLUMNS, "SRC_FILE"
        )
    target.append(name, incoming)


def people_append_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The people table after older files replaced it and newer ones were appended."""
    target = FolderTarget(spark, root or fresh_dir(spark, "people-append"))
    append_newer_people(tables.people(spark, base_dir), target, APPEND_CUTOFF)
    return target.read(PEOPLE)


PEOPLE_APPEND_LOAD_SQL = f"SELECT {PEOPLE_LOAD_COLUMNS} FROM person_csv"


def transactions_incremental_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The transactions table after a run over the older half of the files and one over all."""
    target = FolderTarget(spark, root or fresh_dir(spark, "incremental-load"))
    rows = tables.transactions(spark, base_dir)
    middle = rows.agg(F.percentile_approx("FILE_TIME", 0.5).alias("T"))
    append_new_files(rows.join(F.broadcast(middle), F.col("FILE_TIME") <= F.col("T")), target)
    append_new_files(rows, target)
    return target.read(TRANSACTIONS)


TRANSACTIONS_INCREMENTAL_LOAD_SQL = (
    "SELECT NULLIF(ID, '') AS ID, NULLIF(PERSON_ID, '') AS PERSON_ID, "
    "NULLIF(ITEM_ID, '') AS ITEM_ID, SRC_FILE FROM txn_csv"
)


# ---------------------------------------------------------------- reconciliation


def load_reconciliation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Rows read, rows loaded, values lost to casts and missing keys per table.

    The three tables are loaded under ``root``; LOADED_ROWS counts what they hold afterwards.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "reconciliation"))
    sources = {
        PEOPLE: (tables.people(spark, base_dir), person_load_columns, "AGE",
                 lambda: lenient_int(empty_as_null("AGE"))),
        ITEMS: (tables.items(spark, base_dir), item_load_columns, "PRICE",
                lambda: lenient_float32(empty_as_null("PRICE"))),
        TRANSACTIONS: (tables.transactions(spark, base_dir), transaction_load_columns, None, None),
    }
    rows = []
    for name, (df, transform, cast_col, cast_expr) in sources.items():
        stats = [F.count(F.lit(1)).alias("SOURCE_ROWS"),
                 F.count(F.when(empty_as_null("ID").isNull(), 1)).alias("NULL_KEYS")]
        if cast_col:
            lost = empty_as_null(cast_col).isNotNull() & cast_expr().isNull()
            stats.append(F.count(F.when(lost, 1)).alias("CAST_NULLS"))
        s = df.agg(*stats).first()
        target.replace(name, transform(df))
        loaded = target.read(name).count()
        rows.append((name, s["SOURCE_ROWS"], loaded, s["CAST_NULLS"] if cast_col else 0, s["NULL_KEYS"]))
    schema = "TABLE_NAME STRING, SOURCE_ROWS BIGINT, LOADED_ROWS BIGINT, CAST_NULLS BIGINT, NULL_KEYS BIGINT"
    return spark.createDataFrame(rows, schema)


LOAD_RECONCILIATION_SQL = f"""
SELECT 'people' AS TABLE_NAME, count(*)::BIGINT AS SOURCE_ROWS, count(*)::BIGINT AS LOADED_ROWS,
       count(*) FILTER (WHERE NULLIF(AGE, '') IS NOT NULL
                        AND {lenient_int_sql("NULLIF(AGE, '')")} IS NULL)::BIGINT AS CAST_NULLS,
       count(*) FILTER (WHERE NULLIF(ID, '') IS NULL)::BIGINT AS NULL_KEYS
FROM person_csv
UNION ALL
SELECT 'items', count(*), count(*),
       count(*) FILTER (WHERE NULLIF(PRICE, '') IS NOT NULL
                        AND ({lenient_float_sql("NULLIF(PRICE, '')")}) IS NULL),
       count(*) FILTER (WHERE NULLIF(ID, '') IS NULL)
FROM item_csv
UNION ALL
SELECT 'transactions', count(*), count(*), 0, count(*) FILTER (WHERE NULLIF(ID, '') IS NULL)
FROM txn_csv
"""


# ---------------------------------------------------------------- merges


def people_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the person directory's rows into a people table keyed by ID.

    The rows are applied file by file in FILE_TIME order batches (older half,
    then everything again) to show that replaying files changes nothing; the
    table ends with each person's current row.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "people-upsert"))
    rows = tables.people(spark, base_dir).select("ID", *PERSON_VERSION_ORDER)
    middle = rows.agg(F.percentile_approx(F.unix_micros("FILE_TIME"), 0.5)).first()[0]
    if middle is not None:
        merge_latest(target, PEOPLE, rows.where(F.unix_micros("FILE_TIME") <= middle),
                     "ID", PERSON_VERSION_ORDER)
    merge_latest(target, PEOPLE, rows, "ID", PERSON_VERSION_ORDER)
    return upserted_people(target)


PEOPLE_UPSERT_SQL = f"""
WITH {CURRENT_PERSON_CTE}
SELECT {PEOPLE_LOAD_COLUMNS}, FILE_TIME FROM person_cur
"""


def item_catalogue_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the items table from the catalogue: the greatest seq of each id wins.

    The catalogue is applied twice (an older part first, then all of it) to
    show that the merge is idempotent and that older listings never win.
    """
    target = FolderTarget(spark, root or fresh_dir(spark, "item-refresh"))
    products = tables.product_feed(spark, base_dir)
    middle = products.agg(F.percentile_approx("seq", 0.5)).first()[0]
    order = ["SEQ"]
    if middle is not None:
        merge_latest(target, ITEMS, latest_catalogue_items(products.where(F.col("seq") <= middle)),
                     "ID", order)
    merge_latest(target, ITEMS, latest_catalogue_items(products), "ID", order)
    merge_latest(target, ITEMS, latest_catalogue_items(products), "ID", order)
    return target.read(ITEMS).select("ID", "SEQ", "CATEGORY", "PRICE")
