"""Structured Streaming jobs over arriving feed pages and transaction files.

Every job reads a file stream, keeps its progress and state in a checkpoint
folder, and writes each micro-batch exactly once: a restarted query replays
at most the batch it was in, and the table sinks skip a batch that this
checkpoint has already committed.  Run them with ``trigger(availableNow=True)`` to
catch up and stop, or with a processing-time trigger to run continuously.

Late rows are never dropped: the aggregations keep no watermark, so their
state is bounded by the number of groups (hour windows, keys), not by time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators.joins import hot_key_join
from shopfloor.operators.lineage import as_table
from shopfloor.sources import feeds
from shopfloor.sources.targets import FolderTarget


def file_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_name(batch: DataFrame, query: str, batch_id: int) -> str:
    """Names a micro-batch of one checkpoint, so that a replay of it is recognised."""
    checkpoint_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query}:{checkpoint_id}:{batch_id}"


class BatchAppendSink:
    """A ``foreachBatch`` sink that appends each micro-batch to a table once.

    The checkpoint's own id and the batch id go into the table's commit
    record.  A batch replayed after a restart finds its record and changes
    nothing; a new checkpoint on an old table never meets such a record.  The
    replayed batch is still computed, as its state has to be committed again.
    """

    def __init__(self, target: FolderTarget, name: str, query: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None):
        self.target, self.name, self.query, self.transform = target, name, query, transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        run = run_name(batch, self.query, batch_id)
        out = self.transform(batch) if self.transform else batch
        if self.target.committed_by(self.name, run):
            out.write.format("noop").mode("overwrite").save()
            return
        self.target.append(self.name, out.withColumn("_BATCH", F.lit(batch_id)), run=run)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- person feed


def start_person_feed_ingest(
    pages: DataFrame, checkpoint: str, target: FolderTarget, seed: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest arriving person pages into ``persons`` and ``quarantine`` tables.

    Copies of a stored page (same page_no and fetched_at) are dropped with
    checkpointed state, however late they arrive.  Each batch applies the
    quarantine rules; keys hash the seed and the element's identity, so a
    replayed batch reproduces the same rows.
    """
    distinct_pages = pages.dropDuplicates(["page_no", "fetched_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read once for both tables
        try:
            persons, quarantine = feeds.quarantine_person_pages(batch, seed)
            BatchAppendSink(target, "persons", "person-feed")(persons, batch_id)
            BatchAppendSink(target, "quarantine", "person-feed")(quarantine, batch_id)
        finally:
            batch.unpersist()

    writer = distinct_pages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingested_persons(target: FolderTarget) -> DataFrame:
    return target.read("persons").drop("_BATCH")


def start_page_windows(
    pages: DataFrame, checkpoint: str, target: FolderTarget, available_now: bool = True
) -> StreamingQuery:
    """Hourly counts of stored responses and persons, updated as late rows arrive."""
    parsed = feeds.parsed_pages(pages)
    counts = parsed.groupBy(F.window("fetched_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count(F.when(F.col("status").between(200, 299), 1)).alias("OK_ROWS"),
        F.coalesce(F.sum(F.array_size("RESULTS")), F.lit(0)).cast("bigint").alias("RESULTS"),
    ).select(
        F.col("window.start").alias("WINDOW_START"),
        F.col("window.end").alias("WINDOW_END"),
        "ROWS", "OK_ROWS", "RESULTS",
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every window; replacing the table is idempotent.
        target.replace("page_windows", batch, run=f"page-windows:{batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- transactions


def start_item_counts(
    txn: DataFrame, checkpoint: str, target: FolderTarget, available_now: bool = True
) -> StreamingQuery:
    """Running row counts per (item, buyer), kept in checkpointed state.

    Exact distinct buyers need the buyer in the key; each batch appends the
    (item, buyer) groups it changed, and ``item_counts`` reads the latest
    version of every group, which is the one with the largest count.
    """
    pairs = txn.groupBy("ITEM_ID", "PERSON_ID").agg(
        F.count(F.lit(1)).alias("ROWS"), F.max("FILE_TIME").alias("LAST_FILE_TIME")
    )
    writer = pairs.writeStream.outputMode("update").foreachBatch(
        BatchAppendSink(target, "item_buyer_counts", "item-counts")
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def item_counts(target: FolderTarget) -> DataFrame:
    """Per ITEM_ID: rows, distinct buyers and the latest file time so far."""
    updates = target.read("item_buyer_counts")
    latest = updates.groupBy("ITEM_ID", "PERSON_ID").agg(
        F.max("ROWS").alias("ROWS"), F.max("LAST_FILE_TIME").alias("LAST_FILE_TIME")
    )
    return latest.groupBy("ITEM_ID").agg(
        F.sum("ROWS").cast("bigint").alias("ROWS"),
        F.count("PERSON_ID").alias("BUYERS"),
        F.max("LAST_FILE_TIME").alias("LAST_FILE_TIME"),
    )


def orphan_flags(txn: DataFrame, person_ids: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Transaction rows with MISSING = 'person', 'item', 'both' or NULL."""
    p = person_ids.select(F.col("ID").alias("_P")).distinct().withColumn("_PK", F.lit(True))
    i = item_ids.select(F.col("ID").alias("_I")).distinct().withColumn("_IK", F.lit(True))
    flagged = txn.join(p, txn["PERSON_ID"] == p["_P"], "left").join(i, txn["ITEM_ID"] == i["_I"], "left")
    pm = F.col("PERSON_ID").isNotNull() & F.col("_PK").isNull()
    im = F.col("ITEM_ID").isNotNull() & F.col("_IK").isNull()
    missing = F.when(pm & im, "both").when(pm, "person").when(im, "item")
    return flagged.withColumn("MISSING", missing).drop("_P", "_PK", "_I", "_IK")


def start_orphan_alerts(
    txn: DataFrame, person_ids: DataFrame, item_ids: DataFrame, checkpoint: str, out_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append an alert for every arriving transaction whose buyer or product is unknown.

    A stream-static join against the person and item keys; the Parquet file
    sink commits each batch once through its own log in ``out_dir``.
    """
    alerts = orphan_flags(txn, person_ids, item_ids).where(F.col("MISSING").isNotNull()).select(
        "ID", "PERSON_ID", "ITEM_ID", "SRC_FILE", "MISSING"
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_dir)


def start_transaction_dedup(
    txn: DataFrame, checkpoint: str, target: FolderTarget, available_now: bool = True
) -> StreamingQuery:
    """Keep the first-written version of every transaction ID.

    State holds one row per ID: the least (FILE_TIME, SRC_FILE, PERSON_ID,
    ITEM_ID), NULL lowest.  Each batch appends the versions it changed to
    ``transaction_versions``; ``publish_transactions`` makes the table with one
    row per ID from them.
    """
    first = txn.groupBy("ID").agg(
        F.min(F.struct("FILE_TIME", "SRC_FILE", "PERSON_ID", "ITEM_ID")).alias("F")
    ).select("ID", "F.PERSON_ID", "F.ITEM_ID", "F.FILE_TIME", "F.SRC_FILE")
    writer = first.writeStream.outputMode("update").foreachBatch(
        BatchAppendSink(target, "transaction_versions", "transaction-dedup")
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def publish_transactions(target: FolderTarget) -> DataFrame:
    """Replace ``first_transactions`` with one row per ID: its earliest version seen so far.

    Run it after a catch-up or on a schedule: it rewrites the table once,
    however many batches have arrived since the last time.
    """
    versions = target.read("transaction_versions")
    latest = versions.groupBy("ID").agg(
        F.min(F.struct("FILE_TIME", "SRC_FILE", "PERSON_ID", "ITEM_ID")).alias("F")
    )
    target.replace("first_transactions", latest.select("ID", "F.PERSON_ID", "F.ITEM_ID", "F.FILE_TIME"))
    return target.read("first_transactions")


# The tables a transaction waits for, with the columns that name a row of each.
ARRIVALS = {"transactions": ["ID", "PERSON_ID", "ITEM_ID"], "people": ["ID"], "items": ["ID"]}


def start_arrivals(
    rows: DataFrame, name: str, checkpoint: str, target: FolderTarget, available_now: bool = True
) -> StreamingQuery:
    """Keep when each row of table ``name`` (a key of ``ARRIVALS``) was first written.

    Keys stay in checkpointed state however long they wait for their partners
    in the other tables.  Each batch appends the keys it brought or dated
    earlier to ``<name>_arrivals``.
    """
    first = rows.groupBy(*ARRIVALS[name]).agg(F.min("FILE_TIME").alias("SINCE"))
    writer = first.writeStream.outputMode("update").foreachBatch(
        BatchAppendSink(target, f"{name}_arrivals", f"{name}-arrivals")
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def publish_resolved(target: FolderTarget) -> DataFrame:
    """Replace ``resolved_transactions`` with every transaction whose buyer and product have arrived.

    READY_AT is the latest of the three first times.  Run it after a catch-up
    or on a schedule; transactions without a partner simply wait for a later run.
    """
    since = {
        name: target.read(f"{name}_arrivals").groupBy(*keys).agg(F.min("SINCE").alias(f"{name}_since"))
        for name, keys in ARRIVALS.items()
    }
    people = since["people"].withColumnRenamed("ID", "BUYER")
    items = since["items"].withColumnRenamed("ID", "PRODUCT")
    ready = hot_key_join(as_table(since["transactions"], "arrivals"), people, "PERSON_ID", "BUYER", how="inner")
    ready = hot_key_join(as_table(ready, "known-buyers"), items, "ITEM_ID", "PRODUCT", how="inner")
    latest = F.greatest(*[f"{name}_since" for name in ARRIVALS]).alias("READY_AT")
    target.replace("resolved_transactions", ready.select("ID", "PERSON_ID", "ITEM_ID", latest))
    return target.read("resolved_transactions")
