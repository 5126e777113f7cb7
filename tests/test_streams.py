import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.plans import streams
from shopfloor.plans.feeds import PERSON_FEED_PERSONS_SQL
from shopfloor.sources.targets import FolderTarget
from shopfloor.streaming import jobs, sessions
from tests.oracle import assert_same, duck

CASES = [
    (streams.page_stream_windows, streams.PAGE_STREAM_WINDOWS_SQL),
    (streams.transactions_stream_counts, streams.TRANSACTIONS_STREAM_COUNTS_SQL),
    (streams.stream_orphan_alerts, streams.STREAM_ORPHAN_ALERTS_SQL),
    (streams.transactions_stream_dedup, streams.TRANSACTIONS_STREAM_DEDUP_SQL),
    (streams.transactions_stream_resolve, streams.TRANSACTIONS_STREAM_RESOLVE_SQL),
    (streams.stream_buyer_sessions, streams.STREAM_BUYER_SESSIONS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_stream_matches_sql(spark, request, which, query, sql, scratch_dir):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base, os.path.join(scratch_dir, "w")), duck(base, sql))


def test_person_feed_stream_matches_batch_rules(spark, sf001, scratch_dir):
    persons = streams.person_feed_stream_ingest(spark, sf001, os.path.join(scratch_dir, "w"))
    assert_same(persons.drop("ID"), duck(sf001, PERSON_FEED_PERSONS_SQL))
    assert persons.select("ID").distinct().count() == persons.count()


def _split_into_files(spark, df, order_col, directory, parts):
    """Write ``df`` as ``parts`` Parquet files, oldest rows first."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(directory, f"part-{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_streams_survive_restarts_without_repeats(spark, sf001, scratch_dir):
    txn = spark.read.parquet(f"{sf001}/txn_csv.parquet")
    staged = os.path.join(scratch_dir, "staged")
    _split_into_files(spark, txn, "FILE_TIME", staged, 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    target = FolderTarget(spark, os.path.join(scratch_dir, "tables"))
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    dedup_cp = os.path.join(scratch_dir, "dedup-checkpoint")
    for i in range(1, 4):
        # A new file lands, the job restarts from its checkpoint and catches up.
        src = os.path.join(staged, f"part-{i:03d}")
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), os.path.join(landing, f"{i}-{f}"))
        stream = jobs.file_stream(spark, landing, txn.schema)
        jobs.run_to_end(jobs.start_item_counts(stream, checkpoint, target))
        jobs.run_to_end(jobs.start_item_counts(stream, checkpoint, target))
        jobs.run_to_end(jobs.start_transaction_dedup(stream, dedup_cp, target))
    assert_same(jobs.item_counts(target), duck(sf001, streams.TRANSACTIONS_STREAM_COUNTS_SQL))
    assert_same(jobs.publish_transactions(target), duck(sf001, streams.TRANSACTIONS_STREAM_DEDUP_SQL))


def _forget_last_commit(checkpoint):
    """Leave a checkpoint as a crash between the table's commit and the stream's own leaves it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_streams_survive_a_crash_between_commits(spark, sf001, scratch_dir):
    txn = streams.table_stream(spark, sf001, "txn_csv")
    pages = streams.table_stream(spark, sf001, "person_pages")
    target = FolderTarget(spark, os.path.join(scratch_dir, "tables"))
    starts = {
        "counts": lambda cp: jobs.start_item_counts(txn, cp, target),
        "dedup": lambda cp: jobs.start_transaction_dedup(txn, cp, target),
        "persons": lambda cp: jobs.start_person_feed_ingest(pages, cp, target, "seed"),
    }
    for name, start in starts.items():
        checkpoint = os.path.join(scratch_dir, name)
        jobs.run_to_end(start(checkpoint))
        _forget_last_commit(checkpoint)
        jobs.run_to_end(start(checkpoint))
    first = jobs.publish_transactions(target)
    assert_same(first, duck(sf001, streams.TRANSACTIONS_STREAM_DEDUP_SQL))
    assert_same(jobs.item_counts(target), duck(sf001, streams.TRANSACTIONS_STREAM_COUNTS_SQL))
    assert_same(jobs.ingested_persons(target).drop("ID"), duck(sf001, PERSON_FEED_PERSONS_SQL))


def test_new_checkpoint_on_an_old_table_loses_nothing(spark, sf001, scratch_dir):
    txn = spark.read.parquet(f"{sf001}/txn_csv.parquet")
    target = FolderTarget(spark, os.path.join(scratch_dir, "tables"))
    halves = _split_into_files(spark, txn, "FILE_TIME", os.path.join(scratch_dir, "halves"), 2)
    for i, half in enumerate(halves):
        stream = jobs.file_stream(spark, half, txn.schema)
        jobs.run_to_end(jobs.start_transaction_dedup(stream, os.path.join(scratch_dir, f"cp{i}"), target))
    assert_same(jobs.publish_transactions(target), duck(sf001, streams.TRANSACTIONS_STREAM_DEDUP_SQL))


def test_sessions_do_not_depend_on_batches_or_restarts(spark, odd, scratch_dir):
    rows = spark.read.parquet(f"{odd}/txn_arrivals.parquet")
    target = FolderTarget(spark, os.path.join(scratch_dir, "tables"))
    checkpoint, landing = os.path.join(scratch_dir, "checkpoint"), os.path.join(scratch_dir, "landing")
    times = [r[0] for r in rows.select("ARRIVED_AT").distinct().orderBy("ARRIVED_AT").collect()]
    cuts = [times[0], times[1], times[len(times) // 3], times[len(times) // 2], times[-1]]
    open_rows = []
    for i, upto in enumerate(cuts):
        after = F.col("ARRIVED_AT") > cuts[i - 1] if i else F.lit(True)
        rows.where(after & (F.col("ARRIVED_AT") <= upto)).coalesce(1).write.mode("append").parquet(landing)
        for crashed in (True, False):
            stream = jobs.file_stream(spark, landing, rows.schema)
            jobs.run_to_end(sessions.start_buyer_sessions(stream, checkpoint, target))
            if crashed:
                _forget_last_commit(checkpoint)
        open_rows.append(target.read(sessions.OPEN).count())
    assert_same(target.read(sessions.SESSIONS), duck(odd, streams.STREAM_BUYER_SESSIONS_SQL))
    late = """WITH a AS (SELECT ARRIVED_AT, max(FILE_TIME) AS M FROM txn_arrivals GROUP BY 1)
        SELECT * FROM txn_arrivals t WHERE FILE_TIME < (SELECT max(M) FROM a WHERE a.ARRIVED_AT < t.ARRIVED_AT) - INTERVAL 72 HOUR"""
    assert_same(target.read(sessions.LATE).select(*rows.columns), duck(odd, late))
    assert max(open_rows) < rows.count() / 2  # what is over is forgotten
