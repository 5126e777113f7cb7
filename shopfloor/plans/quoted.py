"""CSV text whose quoted fields hold commas, quotes and line breaks, read in parallel.

Whether a line begins inside a quoted field depends on all quotes before it in
its file.  A file is therefore cut into blocks of lines.  Each block finds its
records for both cases, for a start inside and outside a quoted field; the
quotes of the blocks before it then tell which case holds.  Only one row per
block is put in order along a file, so a file that makes up most of the data
is read by as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions import empty_as_null
from shopfloor.operators.lineage import as_table
from shopfloor.sources import tables

BLOCK_LINES = 100_000


def lines_with_record(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """PATH, LINE_NO, TEXT and RECORD, the number of the line on which the line's record starts.

    ``WHOLE`` tells that the record is this line alone.  Blank lines between
    records and each file's first record, its header, are left out.
    """
    text = F.regexp_replace("text", r"\r\z", "")
    quotes = F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))
    rows = lines.select(
        F.col("path").alias("PATH"), F.col("line_no").alias("LINE_NO"), text.alias("TEXT"),
        (quotes % 2).alias("ODD"), F.floor(F.col("line_no") / block_lines).alias("BLOCK"),
    )
    within = Window.partitionBy("PATH", "BLOCK").orderBy("LINE_NO")
    before = F.coalesce(F.sum("ODD").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    rows = as_table(rows.withColumn("SIDE", before), "quoted-lines")

    def per_side(best, where: Column | None = None) -> list[Column]:
        """For a block that starts outside (0) and inside (1) quotes: the ``best`` line on which a record starts."""
        where = F.lit(True) if where is None else where
        return [best(F.when((F.col("SIDE") == side) & where, F.col("LINE_NO"))) for side in (0, 1)]

    blocks = rows.groupBy("PATH", "BLOCK").agg(
        (F.sum("ODD") % 2).alias("ODD"),
        F.array(*per_side(F.max)).alias("LAST"),
        F.array(*per_side(F.min, F.col("TEXT") != "")).alias("FIRST"),
    )
    along = Window.partitionBy("PATH").orderBy("BLOCK").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("INSIDE", (F.coalesce(F.sum("ODD").over(along), F.lit(0)) % 2).cast("int"))
    blocks = blocks.select(
        "PATH", "BLOCK", "INSIDE",
        F.max(F.get("LAST", F.col("INSIDE"))).over(along).alias("CARRIED"),
        F.min(F.get("FIRST", F.col("INSIDE"))).over(Window.partitionBy("PATH")).alias("HEADER"),
    )
    placed = rows.join(blocks, ["PATH", "BLOCK"])
    starts = F.col("SIDE") == F.col("INSIDE")
    latest = F.max(F.when(starts, F.col("LINE_NO"))).over(within.rowsBetween(Window.unboundedPreceding, 0))
    found = placed.select(
        "PATH", "LINE_NO", "TEXT", F.coalesce(latest, "CARRIED").alias("RECORD"), "HEADER",
        (starts & (F.col("ODD") == 0)).alias("WHOLE"),
    )
    return found.where((F.col("RECORD") != F.col("HEADER")) & ~(F.col("WHOLE") & (F.col("TEXT") == ""))).drop("HEADER")


def quoted_fields(record: Column) -> Column:
    """The fields of a record; quotes around a field are taken off and doubled ones inside it halved.

    Commas outside of quotes are turned into line feeds, at which the record is
    then split; its own line feeds are escaped meanwhile.
    """
    def swap(text: Column, old: str, new: str) -> Column:
        return F.replace(text, F.lit(old), F.lit(new))

    def unescaped(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, r"\\\\"), lambda part: swap(part, "\\n", "\n")), "\\")

    def unquoted(field: Column) -> Column:
        quotes = F.length(field) - F.length(swap(field, '"', ""))
        wrapped = field.startswith('"') & field.endswith('"') & (quotes % 2 == 0)
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(wrapped, swap(inner, '""', '"')).otherwise(empty_as_null(field))

    parts = F.split(swap(swap(record, "\\", "\\\\"), "\n", "\\n"), '"')
    marked = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))
    quoted = F.transform(F.split(F.array_join(marked, '"'), "\n"), lambda field: unquoted(unescaped(field)))
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(F.transform(F.split(record, ","), empty_as_null))


def read_quoted_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """PATH, LINE_NO and FIELDS of every record below the header of its file.

    Only records that span lines are brought together; a quote that is never
    closed makes the last record run to the end of the file.
    """
    rows = as_table(lines_with_record(lines, block_lines), "record-lines")
    whole = rows.where("WHOLE").select("PATH", "LINE_NO", "TEXT")
    pieces = F.array_sort(F.collect_list(F.struct("LINE_NO", "TEXT")))
    spanning = rows.where("NOT WHOLE").groupBy("PATH", F.col("RECORD").alias("LINE_NO")).agg(
        F.array_join(F.transform(pieces, lambda piece: piece["TEXT"]), "\n").alias("TEXT")
    )
    return whole.unionByName(spanning).select("PATH", "LINE_NO", quoted_fields(F.col("TEXT")).alias("FIELDS"))


def quoted_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of the CSV files with quoted fields."""
    return read_quoted_lines(tables.quoted_lines(spark, base_dir))
