"""Streaming jobs run over a data set's tables until they have caught up.

Each function streams one table (new files of it would arrive as new
micro-batches), runs the query with ``availableNow`` into a fresh folder
holding its checkpoint and sink tables, and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans.feeds import new_seed
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from shopfloor.sources.workspace import fresh_dir
from shopfloor.streaming import jobs, sessions


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A file stream over one table of a data set directory.

    The glob names exactly the table's file, which makes its folder the
    stream's base path, whether the table is one file or a folder of parts.
    """
    schema = tables.read_table(spark, base_dir, name).schema
    return jobs.file_stream(spark, f"{base_dir.rstrip('/')}/{name}.parque[t]", schema)


def _workspace(spark: SparkSession, purpose: str, root: str | None) -> tuple[str, FolderTarget]:
    root = root or fresh_dir(spark, purpose)
    return root, FolderTarget(spark, f"{root}/tables")


def person_feed_stream_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Stream the person pages through the quarantine rules into a persons table."""
    root, target = _workspace(spark, "person-feed-stream", root)
    pages = table_stream(spark, base_dir, "person_pages")
    jobs.run_to_end(jobs.start_person_feed_ingest(pages, f"{root}/checkpoint", target, new_seed()))
    return jobs.ingested_persons(target)


def page_stream_windows(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Hourly counts of stored responses and persons, computed as a stream."""
    root, target = _workspace(spark, "page-windows", root)
    pages = table_stream(spark, base_dir, "person_pages")
    jobs.run_to_end(jobs.start_page_windows(pages, f"{root}/checkpoint", target))
    return target.read("page_windows")


PAGE_STREAM_WINDOWS_SQL = """
WITH j AS (SELECT fetched_at, status, CASE WHEN json_valid(body) THEN body END AS body FROM person_pages),
p AS (SELECT fetched_at, status, coalesce(json_type(body) = 'OBJECT'
        AND json_type(body, '$.results') = 'ARRAY', false) AS ok, body FROM j)
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS WINDOW_START,
       date_trunc('hour', timezone('UTC', fetched_at)) + INTERVAL 1 HOUR AS WINDOW_END,
       count(*)::BIGINT AS ROWS,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299)::BIGINT AS OK_ROWS,
       coalesce(sum(CASE WHEN ok THEN json_array_length(body, '$.results') END), 0)::BIGINT AS RESULTS
FROM p GROUP BY 1, 2
"""


def transactions_stream_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Running purchase rows, distinct buyers and latest file time per item, as a stream."""
    root, target = _workspace(spark, "item-counts", root)
    txn = table_stream(spark, base_dir, "txn_csv")
    jobs.run_to_end(jobs.start_item_counts(txn, f"{root}/checkpoint", target))
    return jobs.item_counts(target)


TRANSACTIONS_STREAM_COUNTS_SQL = """
SELECT ITEM_ID, count(*)::BIGINT AS ROWS, count(DISTINCT PERSON_ID)::BIGINT AS BUYERS,
       max(FILE_TIME) AS LAST_FILE_TIME
FROM txn_csv GROUP BY ITEM_ID
"""


def stream_orphan_alerts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Alerts for arriving transactions whose buyer or product is unknown."""
    root = root or fresh_dir(spark, "orphan-alerts")
    txn = table_stream(spark, base_dir, "txn_csv")
    query = jobs.start_orphan_alerts(
        txn, tables.people(spark, base_dir), tables.items(spark, base_dir),
        f"{root}/checkpoint", f"{root}/alerts",
    )
    jobs.run_to_end(query)
    return spark.read.parquet(f"{root}/alerts")


STREAM_ORPHAN_ALERTS_SQL = """
WITH f AS (SELECT *, PERSON_ID IS NOT NULL AND PERSON_ID NOT IN (SELECT ID FROM person_csv) AS pm,
                ITEM_ID IS NOT NULL AND ITEM_ID NOT IN (SELECT ID FROM item_csv) AS im FROM txn_csv)
SELECT ID, PERSON_ID, ITEM_ID, SRC_FILE,
       CASE WHEN pm AND im THEN 'both' WHEN pm THEN 'person' ELSE 'item' END AS MISSING
FROM f WHERE pm OR im
"""


def transactions_stream_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Each transaction ID once, in its first-written version, computed as a stream."""
    root, target = _workspace(spark, "transaction-dedup", root)
    txn = table_stream(spark, base_dir, "txn_csv")
    jobs.run_to_end(jobs.start_transaction_dedup(txn, f"{root}/checkpoint", target))
    return jobs.publish_transactions(target)


TRANSACTIONS_STREAM_DEDUP_SQL = """
SELECT ID, PERSON_ID, ITEM_ID, FILE_TIME FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY FILE_TIME, SRC_FILE,
         PERSON_ID NULLS FIRST, ITEM_ID NULLS FIRST) AS rn FROM txn_csv)
WHERE rn = 1
"""


def transactions_stream_resolve(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Streamed transactions once their buyer and product have arrived too."""
    root, target = _workspace(spark, "transaction-resolve", root)
    for name, table in (("transactions", "txn_csv"), ("people", "person_csv"), ("items", "item_csv")):
        jobs.run_to_end(jobs.start_arrivals(table_stream(spark, base_dir, table), name, f"{root}/checkpoint-{name}", target))
    return jobs.publish_resolved(target)


TRANSACTIONS_STREAM_RESOLVE_SQL = """
WITH t AS (SELECT ID, PERSON_ID, ITEM_ID, min(FILE_TIME) AS T FROM txn_csv GROUP BY ALL),
p AS (SELECT ID AS PERSON_ID, min(FILE_TIME) AS P FROM person_csv GROUP BY ALL),
i AS (SELECT ID AS ITEM_ID, min(FILE_TIME) AS I FROM item_csv GROUP BY ALL)
SELECT ID, PERSON_ID, ITEM_ID, greatest(T, P, I) AS READY_AT FROM t JOIN p USING (PERSON_ID) JOIN i USING (ITEM_ID)
"""


def stream_buyer_sessions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Buying sessions that are over, from transaction files read in order of arrival."""
    root, target = _workspace(spark, "buyer-sessions", root)
    arrivals = table_stream(spark, base_dir, "txn_arrivals")
    jobs.run_to_end(sessions.start_buyer_sessions(arrivals, f"{root}/checkpoint", target))
    return target.read(sessions.SESSIONS)


STREAM_BUYER_SESSIONS_SQL = """
WITH a AS (SELECT ARRIVED_AT, max(FILE_TIME) AS M FROM txn_arrivals GROUP BY 1),
c AS (SELECT ARRIVED_AT, max(M) OVER (ORDER BY ARRIVED_AT ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 72 HOUR AS CLOCK FROM a),
r AS (SELECT t.* FROM txn_arrivals t JOIN c USING (ARRIVED_AT)
      WHERE PERSON_ID IS NOT NULL AND coalesce(FILE_TIME >= CLOCK, true)),
g AS (SELECT *, coalesce(FILE_TIME - lag(FILE_TIME) OVER w > INTERVAL 24 HOUR, true) AS first
      FROM r WINDOW w AS (PARTITION BY PERSON_ID ORDER BY FILE_TIME)),
s AS (SELECT *, sum(first::INTEGER) OVER (PARTITION BY PERSON_ID ORDER BY FILE_TIME) AS n FROM g)
SELECT PERSON_ID, min(FILE_TIME) AS SESSION_START, max(FILE_TIME) AS SESSION_END,
       count(DISTINCT (ID, ITEM_ID))::BIGINT AS PURCHASES, count(DISTINCT ITEM_ID)::BIGINT AS ITEMS
FROM s GROUP BY PERSON_ID, n
HAVING max(FILE_TIME) + INTERVAL 24 HOUR < (SELECT max(FILE_TIME) FROM txn_arrivals) - INTERVAL 72 HOUR
"""
