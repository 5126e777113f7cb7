"""Fresh working folders on the cluster's shared storage.

Jobs that need somewhere to write when the caller names no place (export
folders, stream checkpoints, staging tables) take a new folder under the
session's checkpoint directory (``spark.checkpoint.dir``), falling back to
the warehouse directory.  Both are shared storage on a cluster; nothing
goes to a machine-local temporary folder.  Each call returns a folder no
other run uses, so a rerun never has to clear anything.

Results are read from these folders as long as they are used.  When an
application is done with all of them, ``remove_work_folders`` frees the space.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


_given_out: list[str] = []  # folders of this process


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    _given_out.append(f"{shared_root(spark)}/shopfloor/{purpose}-{stamp}-{uuid.uuid4().hex[:12]}")
    return _given_out[-1]


def remove_work_folders(spark: SparkSession) -> int:
    """Delete the folders that ``fresh_dir`` gave out in this process; returns how many there were.

    Results that were written to such a folder, because the caller named no
    place for them, go too.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs.Path
    removed = 0
    while _given_out:
        path = hadoop(_given_out.pop())
        removed += path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return removed
