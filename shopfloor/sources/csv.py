"""CSV files and directories: the interchange format of the data set.

Every CSV column is read as a string; the load jobs cast afterwards.  A
directory is read in one scan over ``<dir>/*.csv``: Spark lists the files,
skips hidden (``.x``) and temporary (``_x``) names and nested folders, and
splits the work across tasks, instead of one relation per file unioned
together.

Writing caps the rows per file.  ``maxRecordsPerFile`` alone caps each task's
output, so a data set in many partitions would end in many part-filled
files.  ``write_csv`` numbers the rows first (a per-partition count and a
running offset, no global sort) and gives each task consecutive blocks of
``max_rows`` rows, so every file but the last holds exactly ``max_rows``.

A value may hold commas, quotes and line breaks: such a field is written in
quotes, with quotes inside it doubled, and ``spans_lines`` reads it back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.lineage import materialise

DEFAULT_ROWS_PER_FILE = 50_000
ROWS_PER_WRITING_TASK = 5_000_000

# Column layouts of the three data set directories, in file order.
PERSON_CSV_COLUMNS = ["ID", "TITLE", "NAME", "AGE", "GENDER"]
ITEM_CSV_COLUMNS = ["ID", "PRICE", "CATEGORY"]
TRANSACTION_CSV_COLUMNS = ["ID", "PERSON_ID", "ITEM_ID"]

# A quote inside a quoted field is doubled; a backslash is a character like any other.
_QUOTING = {"quote": '"', "escape": '"'}

# Write options that keep values exactly as given: no trimming, UTF-8,
# fields quoted only when they need it.
_WRITE_OPTIONS = _QUOTING | {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _header_flag(header: str | bool) -> str:
    if isinstance(header, bool):
        return "true" if header else "false"
    if header in ("true", "false"):
        return header
    raise ValueError(f"header must be 'true' or 'false', not {header!r}")


def _line_options(spans_lines: bool) -> dict[str, str]:
    """How records end.  A file whose records may span lines is read by a single task."""
    return {"multiLine": "true", "lineSep": "\n"} if spans_lines else {}


def read_csv(spark: SparkSession, path: str, header: str | bool = "true", spans_lines: bool = False) -> DataFrame:
    """One CSV file (or glob) with every column a string.

    ``header`` is 'true' or 'false' (or a bool); without a header the
    columns are ``_c0, _c1, ...``.  ``spans_lines`` takes line breaks inside
    quoted fields as part of them; it suits files of capped size, as
    ``write_csv`` leaves them.
    """
    reader = spark.read.options(**_QUOTING, **_line_options(spans_lines))
    return reader.csv(path, header=_header_flag(header) == "true", inferSchema=False)


class EmptyDirectoryError(FileNotFoundError):
    """A directory that should hold CSV files holds none."""


def read_csv_directory(
    spark: SparkSession,
    directory: str,
    columns: Sequence[str] | None = None,
    check_header: bool = False,
    with_file_facts: bool = False,
    spans_lines: bool = False,
) -> DataFrame:
    """Every top-level ``*.csv`` file of ``directory`` as one table.

    Each file's header line is dropped.  With ``columns``, fields are taken
    by position under those names, short rows padded with NULL and extra
    fields dropped; ``check_header`` additionally rejects a file whose header
    names differ (reordered, renamed).  Without ``columns`` the first file's
    header names the columns.  ``with_file_facts`` adds SRC_FILE (file name)
    and FILE_TIME (its modification time); ``spans_lines`` is that of
    ``read_csv``.  A directory without matching files raises ``EmptyDirectoryError`` before anything else runs.
    """
    pattern = f"{directory.rstrip('/')}/*.csv"
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    reader = reader.options(**_QUOTING, **_line_options(spans_lines))
    if columns is not None:
        reader = reader.schema(string_schema(columns))
        reader = reader.option("enforceSchema", "false" if check_header else "true")
    try:
        df = reader.csv(pattern)
        if columns is None:
            df.schema  # resolves the listing; raises when nothing matches
    except AnalysisException as exc:
        raise EmptyDirectoryError(f"no CSV file in {directory}") from exc
    if columns is not None and not _has_files(spark, pattern):
        raise EmptyDirectoryError(f"no CSV file in {directory}")
    if with_file_facts:
        df = df.select(
            "*",
            F.col("_metadata.file_name").alias("SRC_FILE"),
            F.col("_metadata.file_modification_time").alias("FILE_TIME"),
        )
    return df


def _has_files(spark: SparkSession, pattern: str) -> bool:
    try:
        files = spark.read.format("binaryFile").load(pattern).select("path").limit(1).collect()
    except AnalysisException:
        return False
    return bool(files)


def with_row_index(df: DataFrame, name: str = "_row") -> tuple[DataFrame, int]:
    """Adds a dense 0-based row index in the DataFrame's current order.

    Returns the indexed DataFrame and the row count.

    Every row is stored with its partition and its position there, so the
    order survives storage that gives rows back in any order.  Rows per
    partition are then summed into offsets, a table of one row per partition
    that is joined back; nothing is sorted.
    """
    stored = materialise(
        df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()),
        "row-index",
    )
    counts = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    indexed = stored.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_before") + position)
    return indexed.drop("_pid", "_mid", "_before"), stored.count()


def write_csv(
    df: DataFrame,
    directory: str,
    max_rows: int = DEFAULT_ROWS_PER_FILE,
    exact_fill: bool = True,
) -> None:
    """Append ``df`` to ``directory`` as headed CSV files of at most ``max_rows`` rows.

    The directory is never cleared: a rerun adds files beside the old ones.
    With ``exact_fill`` every new file but the last holds exactly
    ``max_rows`` rows.  No rows leave no file.
    """
    writer_df = df
    if not exact_fill:
        if df.isEmpty():
            return
    else:
        indexed, total = with_row_index(df)
        if not total:
            return
        n_files = -(-total // max_rows)
        usual_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_tasks = min(n_files, max(usual_tasks, -(-total // ROWS_PER_WRITING_TASK)))
        files_per_task = -(-n_files // n_tasks)
        task = F.floor(F.col("_row") / F.lit(max_rows * files_per_task)).cast("int")
        writer_df = indexed.repartitionById(n_tasks, task).drop("_row")
    (
        writer_df.write.mode("append")
        .options(**_WRITE_OPTIONS)
        .option("maxRecordsPerFile", max_rows)
        .csv(directory)
    )
