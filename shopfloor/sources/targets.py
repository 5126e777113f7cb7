"""Target tables that the load jobs replace, append to and merge into.

Two kinds of target share one small interface:

``JdbcTarget`` writes over JDBC (PostgreSQL in production) with Spark's
``DataFrameWriter.jdbc``.  Replace maps to overwrite, append to append and
create-if-absent to ignore.  A JDBC overwrite is not atomic: Spark drops the
table before the new rows arrive.

``FolderTarget`` keeps each table as Parquet under a shared folder, with
all-or-nothing replaces.  Every write goes to a fresh version folder; the
version becomes visible only when a one-row commit record is appended to the
table's log.  A stopped job leaves at most an invisible version behind, so a
rerun can start over without doubling or losing rows, and a record of which
run committed which table lets a resumed run skip finished tables.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.lineage import as_table


class TableTarget:
    """Where the load jobs write: named tables with replace, append and merge."""

    spark: SparkSession

    def exists(self, name: str) -> bool:
        raise NotImplementedError

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def replace(self, name: str, df: DataFrame, run: str | None = None) -> None:
        raise NotImplementedError

    def append(self, name: str, df: DataFrame, run: str | None = None) -> None:
        raise NotImplementedError

    def create_if_absent(self, name: str, df: DataFrame) -> bool:
        """Write ``df`` as table ``name`` unless it exists; True when written."""
        if self.exists(name):
            return False
        self.replace(name, df)
        return True

    def committed_by(self, name: str, run: str) -> bool:
        """True when run ``run`` has committed a write to ``name``."""
        return False


@dataclass
class JdbcTarget(TableTarget):
    """Tables of a database reached over JDBC."""

    spark: SparkSession
    url: str
    properties: dict
    batch_size: int = 10_000

    def _props(self) -> dict:
        return {**self.properties, "batchsize": str(self.batch_size)}

    def exists(self, name: str) -> bool:
        """Asks PostgreSQL's catalogue, so that a lost connection raises and never passes for an absent table."""
        query = f"(SELECT to_regclass('{name}') IS NOT NULL AS found) AS t"
        return self.spark.read.jdbc(self.url, query, properties=self._props()).first()["found"]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self._props())

    def replace(self, name: str, df: DataFrame, run: str | None = None) -> None:
        df.write.jdbc(self.url, name, mode="overwrite", properties=self._props())

    def append(self, name: str, df: DataFrame, run: str | None = None) -> None:
        df.write.jdbc(self.url, name, mode="append", properties=self._props())

    def create_if_absent(self, name: str, df: DataFrame) -> bool:
        existed = self.exists(name)
        df.write.jdbc(self.url, name, mode="ignore", properties=self._props())
        return not existed


_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("run", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass
class StagedVersion:
    """A written but not yet visible version of a table."""

    name: str
    version: str
    schema: T.StructType


@dataclass
class FolderTarget(TableTarget):
    """Parquet tables under ``root``: ``<root>/<name>/v=<version>/`` plus ``<root>/<name>/_log``."""

    spark: SparkSession
    root: str

    def _table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(f"{self._table_dir(name)}/_log")
        except AnalysisException:
            return None

    def _live(self, name: str) -> list:
        """The commits that make up the table now: its last replace and the appends after it."""
        log = self._log(name)
        if log is None:
            return []
        start = log.where("kind = 'replace'").agg(F.max("seq")).first()[0]
        return log.where(F.col("seq") >= F.lit(start)).orderBy("seq").collect()

    def exists(self, name: str) -> bool:
        log = self._log(name)
        return log is not None and not log.isEmpty()

    def committed_by(self, name: str, run: str) -> bool:
        log = self._log(name)
        return log is not None and not log.where(F.col("run") == run).isEmpty()

    def read(self, name: str) -> DataFrame:
        live = self._live(name)
        if not live:
            raise AnalysisException(f"table {name} does not exist in {self.root}")
        schema = T.StructType.fromJson(json.loads(live[0]["schema"]))
        paths = [f"{self._table_dir(name)}/v={c['version']}" for c in live]
        return self.spark.read.schema(schema).parquet(*paths)

    def stage(self, name: str, df: DataFrame) -> StagedVersion:
        """Write ``df`` as a new, still invisible version of ``name``."""
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self._table_dir(name)}/v={version}")
        return StagedVersion(name, version, df.schema)

    def commit(self, staged: StagedVersion, kind: str, run: str | None = None) -> None:
        """Make a staged version visible as a replace or an append."""
        log = self._log(staged.name)
        last = None if log is None else log.agg(F.max("seq")).first()[0]
        seq = 0 if last is None else last + 1
        record = [(seq, staged.version, kind, run, staged.schema.json(),
                   dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        (
            self.spark.createDataFrame(record, _LOG_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(f"{self._table_dir(staged.name)}/_log")
        )

    def replace(self, name: str, df: DataFrame, run: str | None = None) -> None:
        self.commit(self.stage(name, df), "replace", run)

    def append(self, name: str, df: DataFrame, run: str | None = None) -> None:
        if not self.exists(name):
            self.replace(name, df, run)
            return
        self.commit(self.stage(name, df), "append", run)


def merge_latest(
    target: TableTarget, name: str, updates: DataFrame, key: str, order: list[str]
) -> None:
    """Upsert ``updates`` into table ``name`` keeping, per ``key``, the row greatest in ``order``.

    The table and the updates are unioned and reduced with a map-side
    combined ``max`` over a struct of the ordering columns, so replaying old
    rows never overwrites newer ones and a rerun changes nothing.  The merged
    rows are written to shared storage before they replace the table, as a
    target may drop the table it is about to fill.
    """
    combined = updates
    if target.exists(name):
        combined = target.read(name).select(*updates.columns).unionByName(updates)
    payload = [c for c in updates.columns if c not in order and c != key]
    latest = combined.groupBy(key).agg(
        F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_m")
    )
    merged = latest.select(key, *[F.col(f"_m.{c}").alias(c) for c in order + payload])
    target.replace(name, as_table(merged.select(*updates.columns), "merged-rows"))
