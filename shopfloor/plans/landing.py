"""The landing area: raw CSV drops stored as text lines.

Each landed file is a set of ``(path, line_no, text)`` rows.  These jobs
apply the CSV directory rules to them: which files a directory load picks up
(top-level ``*.csv`` files whose name does not start with '.' or '_'), how a
line splits into fields, and whether each file's header is the expected one.
All of it is column expressions over the line table plus per-file aggregates;
file-level facts (column count, header) join back to the lines on the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import lenient_float32
from shopfloor.operators.joins import hot_key_join
from shopfloor.operators.lineage import as_table
from shopfloor.operators.versions import person_load_columns
from shopfloor.plans.sql_common import PEOPLE_LOAD_COLUMNS, lenient_float_sql
from shopfloor.sources import tables
from shopfloor.sources.csv import ITEM_CSV_COLUMNS, PERSON_CSV_COLUMNS, TRANSACTION_CSV_COLUMNS
from shopfloor.sources.targets import FolderTarget
from shopfloor.sources.workspace import fresh_dir

# Header each kind of directory expects, exactly as written.
EXPECTED_HEADERS = {
    "person": ",".join(PERSON_CSV_COLUMNS),
    "item": ",".join(ITEM_CSV_COLUMNS),
    "transaction": ",".join(TRANSACTION_CSV_COLUMNS),
}

KINDS = list(EXPECTED_HEADERS)

# A byte-order mark at the start of a file.
BOM = "\ufeff"


def without_cr(text: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def without_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BOM, "")


def split_fields(text: Column) -> Column:
    """Fields of a line split at every comma; empty fields NULL."""
    return F.transform(F.split(text, ",", -1), lambda x: F.nullif(x, F.lit("")))


def padded(fields: Column, width: Column | int) -> Column:
    """The first ``width`` fields, NULL-padded when the line is short."""
    width = F.lit(width) if isinstance(width, int) else width
    return F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(fields, i))


def loadable_in(kind_dirs: list[str]) -> Column:
    """True for a ``.csv`` file directly inside a folder named one of ``kind_dirs``,
    with a name not starting with '.' or '_'."""
    parent = F.regexp_extract("path", r"(^|/)([^/]+)/[^/]+$", 2)
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return (
        parent.isin(kind_dirs)
        & name.endswith(".csv")
        & ~name.startswith(".")
        & ~name.startswith("_")
    )


def directory_of(path: Column) -> Column:
    """The path up to its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def kind_of_parent(path: Column) -> Column:
    return F.regexp_extract(path, r"(^|/)([^/]+)/[^/]+$", 2)


# ---------------------------------------------------------------- scans


def scan_csv_lines(lines: DataFrame, header: str = "true") -> DataFrame:
    """Rows of every ``.csv`` file in the line table, as padded field lists.

    With a header, line 1 names the columns and is not a row.  The column
    count is line 1's field count; short rows are NULL-padded, extra fields
    dropped, blank lines skipped, a trailing CR and a leading byte-order
    mark removed.  The lines of a huge file are spread over many tasks.
    """
    if header not in ("true", "false"):
        raise ValueError(f"header must be 'true' or 'false', not {header!r}")
    files = lines.where(F.col("path").endswith(".csv"))
    clean = files.select("path", "line_no", without_bom(without_cr(F.col("text"))).alias("t"))
    widths = clean.where(F.col("line_no") == 1).select(
        F.col("path").alias("file"), F.size(F.split("t", ",", -1)).alias("width")
    )
    rows = clean.where(F.col("t") != "")
    if header == "true":
        rows = rows.where(F.col("line_no") != 1)
    return hot_key_join(rows, widths, "path", "file").select(
        F.col("path").alias("PATH"),
        F.col("line_no").alias("LINE_NO"),
        padded(split_fields(F.col("t")), F.coalesce("width", F.lit(1))).alias("FIELDS"),
    )


def csv_file_scan(spark: SparkSession, base_dir: str, header: str = "true") -> DataFrame:
    """Every landed ``.csv`` file as field lists; ``header`` 'true' or 'false' says whether line 1 is one."""
    return scan_csv_lines(tables.landing_lines(spark, base_dir), header)


CSV_FILE_SCAN_SQL = """
WITH c AS (SELECT path, line_no,
                  regexp_replace(regexp_replace(text, '\\r$', ''), '^\\x{FEFF}', '') AS t
           FROM landing_lines WHERE suffix(path, '.csv')),
w AS (SELECT path, len(string_split(t, ',')) AS width FROM c WHERE line_no = 1)
SELECT c.path AS PATH, c.line_no AS LINE_NO,
       list_transform(range(coalesce(w.width, 1)), lambda i: nullif(string_split(c.t, ',')[i + 1], '')) AS FIELDS
FROM c LEFT JOIN w USING (path) WHERE c.t <> '' AND c.line_no <> 1
"""


class NoLoadableFileError(FileNotFoundError):
    """A landing directory holds no file a directory load would read."""


def directory_rows(lines: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """Data rows of the loadable files of every ``kind`` directory, fields by position."""
    files = lines.where(loadable_in([kind]))
    t = without_cr(F.col("text"))
    rows = files.where((F.col("line_no") != 1) & (t != ""))
    fields = split_fields(t)
    return rows.select(
        directory_of(F.col("path")).alias("DIR"),
        F.col("path").alias("PATH"),
        F.col("line_no").alias("LINE_NO"),
        *[F.get(fields, i).alias(c) for i, c in enumerate(columns)],
    )


def check_directories_have_files(lines: DataFrame, kind: str) -> None:
    """Raise when some ``kind`` directory holds no loadable file."""
    in_kind = lines.where(F.col("path").rlike(f"(^|/){kind}/[^/]+(/.*)?$"))
    dirs = in_kind.select(
        F.regexp_extract("path", f"^(.*(^|/){kind})/", 1).alias("DIR"),
        loadable_in([kind]).alias("ok"),
    ).groupBy("DIR").agg(F.max(F.col("ok").cast("int")).alias("ok"))
    empty = dirs.where(F.col("ok") == 0).orderBy("DIR").limit(1).collect()
    if empty:
        raise NoLoadableFileError(f"no loadable CSV file in {empty[0]['DIR']}")


def landing_directory_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every landing transaction directory, each read as one table."""
    lines = tables.landing_lines(spark, base_dir)
    check_directories_have_files(lines, "transaction")
    return directory_rows(lines, "transaction", TRANSACTION_CSV_COLUMNS).select(
        "DIR", *TRANSACTION_CSV_COLUMNS
    )


def _loadable_sql(kinds: list[str]) -> str:
    names = ", ".join(f"'{k}'" for k in kinds)
    return (
        f"regexp_extract(path, '(^|/)([^/]+)/[^/]+$', 2) IN ({names}) "
        "AND suffix(regexp_extract(path, '([^/]+)$', 1), '.csv') "
        "AND NOT starts_with(regexp_extract(path, '([^/]+)$', 1), '.') "
        "AND NOT starts_with(regexp_extract(path, '([^/]+)$', 1), '_')"
    )


LANDING_DIRECTORY_SCAN_SQL = f"""
WITH r AS (SELECT path, line_no, regexp_replace(text, '\\r$', '') AS t FROM landing_lines
           WHERE {_loadable_sql(["transaction"])})
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS DIR,
       nullif(string_split(t, ',')[1], '') AS ID,
       nullif(string_split(t, ',')[2], '') AS PERSON_ID,
       nullif(string_split(t, ',')[3], '') AS ITEM_ID
FROM r WHERE line_no <> 1 AND t <> ''
"""


def positional_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """All loadable landing person files stacked by column position, every row kept."""
    lines = tables.landing_lines(spark, base_dir)
    return directory_rows(lines, "person", PERSON_CSV_COLUMNS).select(
        "PATH", "LINE_NO", *PERSON_CSV_COLUMNS
    )


POSITIONAL_UNION_SQL = f"""
WITH r AS (SELECT path, line_no, regexp_replace(text, '\\r$', '') AS t FROM landing_lines
           WHERE {_loadable_sql(["person"])})
SELECT path AS PATH, line_no AS LINE_NO,
       nullif(string_split(t, ',')[1], '') AS ID, nullif(string_split(t, ',')[2], '') AS TITLE,
       nullif(string_split(t, ',')[3], '') AS NAME, nullif(string_split(t, ',')[4], '') AS AGE,
       nullif(string_split(t, ',')[5], '') AS GENDER
FROM r WHERE line_no <> 1 AND t <> ''
"""


# ---------------------------------------------------------------- inventory


def landing_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed file with its kind, header, line counts and loadability."""
    lines = tables.landing_lines(spark, base_dir)
    t = without_cr(F.col("text"))
    per_file = lines.groupBy(F.col("path").alias("PATH")).agg(
        F.count(F.lit(1)).alias("LINES"),
        F.count(F.when(t == "", 1)).alias("BLANK_LINES"),
        F.max(F.when(F.col("line_no") == 1, without_bom(t))).alias("HEADER"),
    )
    kind = F.regexp_extract("PATH", r"(^|/)(person|item|transaction)/", 2)
    file_name = F.regexp_extract("PATH", r"([^/]*)$", 1)
    return per_file.select(
        "PATH",
        directory_of(F.col("PATH")).alias("DIR"),
        file_name.alias("FILE"),
        F.nullif(kind, F.lit("")).alias("KIND"),
        "LINES", "BLANK_LINES", "HEADER",
        (
            kind_of_parent(F.col("PATH")).isin(KINDS)
            & file_name.endswith(".csv")
            & ~file_name.startswith(".")
            & ~file_name.startswith("_")
        ).alias("LOADABLE"),
    )


LANDING_FILE_INVENTORY_SQL = f"""
SELECT path AS PATH, regexp_extract(path, '^(.*)/[^/]*$', 1) AS DIR,
       regexp_extract(path, '([^/]*)$', 1) AS FILE,
       nullif(regexp_extract(path, '(^|/)(person|item|transaction)/', 2), '') AS KIND,
       count(*)::BIGINT AS LINES,
       count(*) FILTER (WHERE regexp_replace(text, '\\r$', '') = '')::BIGINT AS BLANK_LINES,
       max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(text, '\\r$', ''), '^\\x{{FEFF}}', '') END) AS HEADER,
       {_loadable_sql(KINDS)} AS LOADABLE
FROM landing_lines GROUP BY path
"""


def landing_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loadable landed files whose header line is not exactly the expected one."""
    return header_mismatches(tables.landing_lines(spark, base_dir))


LANDING_HEADER_CHECK_SQL = f"""
WITH f AS (SELECT path AS PATH, regexp_extract(path, '(^|/)([^/]+)/[^/]+$', 2) AS KIND,
                  regexp_replace(text, '\\r$', '') AS HEADER
           FROM landing_lines WHERE line_no = 1 AND {_loadable_sql(KINDS)}),
e AS (SELECT * FROM (VALUES ('person', '{EXPECTED_HEADERS["person"]}'),
                            ('item', '{EXPECTED_HEADERS["item"]}'),
                            ('transaction', '{EXPECTED_HEADERS["transaction"]}')) v(KIND, EXPECTED))
SELECT PATH, KIND, HEADER, EXPECTED FROM f JOIN e USING (KIND) WHERE HEADER <> EXPECTED
"""


class UnexpectedHeaderError(ValueError):
    """A loadable file's header is not the one its directory expects."""


def check_landing_headers(lines: DataFrame) -> None:
    """Fail when any loadable landed file has an unexpected header."""
    bad = header_mismatches(lines).orderBy("PATH").limit(1).collect()
    if bad:
        raise UnexpectedHeaderError(
            f"{bad[0]['PATH']}: header {bad[0]['HEADER']!r}, expected {bad[0]['EXPECTED']!r}"
        )


def header_mismatches(lines: DataFrame) -> DataFrame:
    """PATH, KIND, HEADER and EXPECTED of loadable files with an unexpected header.

    The comparison is exact: case, column order and a byte-order mark count.
    """
    expected = F.create_map(*[x for k, h in EXPECTED_HEADERS.items() for x in (F.lit(k), F.lit(h))])
    firsts = lines.where(loadable_in(KINDS) & (F.col("line_no") == 1)).select(
        F.col("path").alias("PATH"),
        kind_of_parent(F.col("path")).alias("KIND"),
        without_cr(F.col("text")).alias("HEADER"),
    )
    return firsts.withColumn("EXPECTED", F.element_at(expected, F.col("KIND"))).where(
        F.col("HEADER") != F.col("EXPECTED")
    )


# ---------------------------------------------------------------- load

# The target table of each kind of directory, with its columns.
LOADED_COLUMNS = {
    "people": ["ID", "TITLE", "NAME", "AGE", "GENDER", "FIRST_NAME", "LAST_NAME"],
    "items": ["ID", "PRICE", "CATEGORY"],
    "transactions": ["ID", "PERSON_ID", "ITEM_ID"],
}


def checked_lines(lines: DataFrame) -> DataFrame:
    """Every data line of the loadable files with its values by column name, or the REASON it is malformed.

    REASON is 'header' when line 1 is missing or does not hold the expected
    names (in any order and case), 'fields' when a line has another number of
    fields, 'id' when its ID is empty.  Malformed lines have no values.
    """
    files = lines.where(loadable_in(KINDS)).select("path", "line_no", "text", without_cr(F.col("text")).alias("t"))
    names = F.split(F.upper(F.max(without_bom(F.col("t")))), ",")
    headers = files.where(F.col("line_no") == 1).groupBy(F.col("path").alias("file")).agg(names.alias("names"))
    rows = hot_key_join(files.where((F.col("line_no") != 1) & (F.col("t") != "")), headers, "path", "file")
    kind = kind_of_parent(F.col("path"))
    expected = F.create_map(*[
        x for k, h in EXPECTED_HEADERS.items() for x in (F.lit(k), F.array(*[F.lit(c) for c in sorted(h.split(","))]))
    ])
    table = F.create_map(*[F.lit(x) for pair in zip(KINDS, LOADED_COLUMNS) for x in pair])
    fields = F.split("t", ",", -1)

    def value(column: str) -> Column:
        at = F.array_position("names", F.lit(column))
        return F.when(at > 0, F.nullif(F.get(fields, (at - 1).cast("int")), F.lit("")))

    good_header = F.coalesce(F.array_sort("names") == F.element_at(expected, kind), F.lit(False))
    reason = (
        F.when(~good_header, "header").when(F.size(fields) != F.size("names"), "fields").when(value("ID").isNull(), "id")
    )
    columns = dict.fromkeys(PERSON_CSV_COLUMNS + ITEM_CSV_COLUMNS + TRANSACTION_CSV_COLUMNS)
    raw = rows.withColumn("REASON", reason).select(
        F.col("path").alias("PATH"), F.col("line_no").alias("LINE_NO"), F.element_at(table, kind).alias("TABLE_NAME"),
        "REASON", F.col("text").alias("TEXT"), *[F.when(F.col("REASON").isNull(), value(c)).alias(c) for c in columns],
    )
    rest = ["PATH", "LINE_NO", "TABLE_NAME", "REASON", "TEXT", "CATEGORY", "PERSON_ID", "ITEM_ID"]
    return person_load_columns(raw, keep=[*rest, lenient_float32(F.col("PRICE")).alias("PRICE")])


def landing_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load all landed drops into people, items and transactions, malformed lines into a quarantine table.

    The tables lie under ``root``.  Returns every line with its loaded values or its REASON.
    """
    checked = as_table(checked_lines(tables.landing_lines(spark, base_dir)), "landed-lines")
    target = FolderTarget(spark, root or fresh_dir(spark, "landing-load"))
    clean = F.col("REASON").isNull()
    for name, columns in LOADED_COLUMNS.items():
        target.replace(name, checked.where(clean & (F.col("TABLE_NAME") == name)).select(*columns))
    target.replace("landing_quarantine", checked.where(~clean).select("PATH", "LINE_NO", "TEXT", "REASON"))
    return checked.select(
        "PATH", "LINE_NO", "TABLE_NAME", "REASON", *LOADED_COLUMNS["people"], "PRICE", "CATEGORY", "PERSON_ID", "ITEM_ID"
    )


LANDING_LOAD_SQL = f"""
WITH f AS (SELECT path, line_no, regexp_replace(text, '\\r$', '') AS t,
                  regexp_extract(path, '(^|/)([^/]+)/[^/]+$', 2) AS kind
           FROM landing_lines WHERE {_loadable_sql(KINDS)}),
h AS (SELECT path, string_split(upper(max(regexp_replace(t, '^\\x{{FEFF}}', ''))), ',') AS names
      FROM f WHERE line_no = 1 GROUP BY path),
e AS (SELECT * FROM (VALUES ('person', 'people', '{EXPECTED_HEADERS["person"]}'),
                            ('item', 'items', '{EXPECTED_HEADERS["item"]}'),
                            ('transaction', 'transactions', '{EXPECTED_HEADERS["transaction"]}')) v(kind, tab, header)),
r AS (SELECT *, string_split(t, ',') AS v FROM f JOIN e USING (kind) LEFT JOIN h USING (path)
      WHERE line_no <> 1 AND t <> ''),
c AS (SELECT *, CASE WHEN names IS NULL OR list_sort(names) <> list_sort(string_split(header, ',')) THEN 'header'
                     WHEN len(v) <> len(names) THEN 'fields'
                     WHEN v[list_position(names, 'ID')] = '' THEN 'id' END AS REASON FROM r),
x AS (SELECT path AS PATH, line_no AS LINE_NO, tab AS TABLE_NAME, REASON,
             {", ".join(f"CASE WHEN REASON IS NULL THEN v[list_position(names, '{c}')] END AS {c}"
                        for c in dict.fromkeys(PERSON_CSV_COLUMNS + ITEM_CSV_COLUMNS + TRANSACTION_CSV_COLUMNS))}
      FROM c)
SELECT PATH, LINE_NO, TABLE_NAME, REASON, {PEOPLE_LOAD_COLUMNS},
       {lenient_float_sql("NULLIF(PRICE, '')")} AS PRICE, NULLIF(CATEGORY, '') AS CATEGORY,
       NULLIF(PERSON_ID, '') AS PERSON_ID, NULLIF(ITEM_ID, '') AS ITEM_ID
FROM x
"""
