"""Cutting lineage in iterative and multi-write jobs.

A result that several writes read, or that an iteration feeds back into
itself, is materialised once on shared storage: with ``checkpoint()`` when
the session names a checkpoint directory, otherwise as a Parquet table in a
fresh folder of the shared work area.  Either survives a lost executor;
nothing is kept only in executor memory or on one machine's disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopfloor.sources.workspace import fresh_dir


def materialise(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """``df`` computed once and read back from shared storage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def as_table(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """``df`` computed once and read back as a Parquet table on shared storage.

    Smaller than a checkpoint and computed in a single pass; the rows come
    back in no particular order.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
