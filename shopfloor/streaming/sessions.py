"""Buying sessions reported once, as soon as they are over, while transaction files arrive.

The clock stands a fixed delay behind the latest file time that has arrived.
Rows older than the clock at their arrival are late; they go to a table of
their own.  A session is over once it lies more than the gap behind the clock:
no row that is still on time can extend it.  It is then written, and its rows
are forgotten.

Each arriving row is judged by what arrived before it, not by its micro-batch,
so the sessions do not depend on how files are cut into batches.  The open
sessions' rows and the latest file time form the state.  They are one table,
replaced as the last step of a batch: a batch that is replayed after a crash
starts from the state before it, and what it had already written is left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.operators.lineage import as_table
from shopfloor.sources.targets import FolderTarget
from shopfloor.streaming.jobs import run_name

SESSIONS, LATE, OPEN = "buyer_sessions", "late_transactions", "open_purchases"
PURCHASE = ["PERSON_ID", "FILE_TIME", "ID", "ITEM_ID"]


def _hours(count: float) -> Column:
    return F.expr(f"INTERVAL '{int(count * 3600)}' SECOND")


def flag_late(rows: DataFrame, seen: Column, late_hours: float) -> DataFrame:
    """``rows`` with LATE, true where FILE_TIME lies before the clock at ARRIVED_AT.

    ``seen`` is the latest file time of all earlier batches, null at the start.
    Only one row per arrival is put in order.
    """
    arrivals = rows.groupBy("ARRIVED_AT").agg(F.max("FILE_TIME").alias("_LATEST"))
    before = Window.orderBy("ARRIVED_AT").rowsBetween(Window.unboundedPreceding, -1)
    clock = F.greatest(F.max("_LATEST").over(before), seen) - _hours(late_hours)
    clocks = arrivals.select("ARRIVED_AT", clock.alias("_CLOCK"))
    late = F.coalesce(F.col("FILE_TIME") < F.col("_CLOCK"), F.lit(False))
    return rows.join(clocks, "ARRIVED_AT").withColumn("LATE", late).drop("_CLOCK")


def with_session(rows: DataFrame, gap_hours: float) -> DataFrame:
    """``rows`` with SESSION_START and SESSION_END of the buyer's session around FILE_TIME.

    Windows hold one row per buyer and file time, however many purchases a file has.
    """
    in_time = Window.partitionBy("PERSON_ID").orderBy("FILE_TIME")
    since = F.col("FILE_TIME") - F.lag("FILE_TIME").over(in_time)
    starts = F.when(since.isNull() | (since > _hours(gap_hours)), F.col("FILE_TIME"))
    times = rows.select("PERSON_ID", "FILE_TIME").distinct().withColumn("_STARTS", starts)
    times = times.select("PERSON_ID", "FILE_TIME", F.max("_STARTS").over(in_time).alias("SESSION_START"))
    ends = F.max("FILE_TIME").over(Window.partitionBy("PERSON_ID", "SESSION_START"))
    return rows.join(times.withColumn("SESSION_END", ends), ["PERSON_ID", "FILE_TIME"])


def start_buyer_sessions(
    arrivals: DataFrame, checkpoint: str, target: FolderTarget,
    gap_hours: float = 24, late_hours: float = 72, available_now: bool = True,
) -> StreamingQuery:
    """Write each finished session of ``arrivals`` once to the table ``buyer_sessions``.

    A session ends where more than ``gap_hours`` pass without a purchase; the
    clock stands ``late_hours`` behind the latest file time.  Rows that arrived
    together belong in one micro-batch, in the order of ARRIVED_AT.  Rows
    without a buyer move the clock and join no session.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        run = run_name(batch, "buyer-sessions", batch_id)
        if target.committed_by(OPEN, run):
            return
        waiting = target.read(OPEN) if target.exists(OPEN) else batch.select(*PURCHASE).limit(0)
        seen = waiting.where(F.col("PERSON_ID").isNull()).agg(F.max("FILE_TIME")).first()[0]
        judged = as_table(flag_late(batch, F.lit(seen).cast("timestamp"), late_hours), "judged-transactions")
        seen = max((t for t in (seen, judged.agg(F.max("FILE_TIME")).first()[0]) if t is not None), default=None)
        latest = F.lit(seen).cast("timestamp")
        on_time = judged.where(~F.col("LATE")).select(*PURCHASE).union(waiting.select(*PURCHASE))
        known = on_time.where(F.col("PERSON_ID").isNotNull()).distinct()
        rows = as_table(with_session(known, gap_hours), "session-rows")
        over = F.col("SESSION_END") + _hours(gap_hours) < latest - _hours(late_hours)
        finished = rows.where(over).groupBy("PERSON_ID", "SESSION_START", "SESSION_END").agg(
            F.count_distinct(F.struct("ID", "ITEM_ID")).alias("PURCHASES"), F.count_distinct("ITEM_ID").alias("ITEMS")
        )
        late = judged.where("LATE").drop("LATE")
        for name, part in ((SESSIONS, finished), (LATE, late)):
            if not target.committed_by(name, run):
                target.append(name, part, run=run)
        # The row without a buyer keeps the latest file time.
        clock = rows.sparkSession.range(1).select(
            F.lit(None).cast("string").alias("PERSON_ID"), latest.alias("FILE_TIME"),
            F.lit(None).cast("string").alias("ID"), F.lit(None).cast("string").alias("ITEM_ID"),
        )
        target.replace(OPEN, rows.where(~over).select(*PURCHASE).union(clock), run=run)

    writer = arrivals.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
