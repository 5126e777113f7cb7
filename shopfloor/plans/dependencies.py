"""Which columns of the CSV data determine others, and which hold the keys of others.

Columns X determine a column A exactly when X has as many distinct values
as X and A together.  All column sets of one size are counted in one job, as
grouping sets.  The search goes from small sets to larger ones and counts only
sets that are still open: those of which no part determines the column, and
which a small sample does not refute.  A sample can only refute, so what is
reported always holds for all rows.  To refute anything it must hold rows that
are equal in the set, which a random draw from many rows hardly has; so the
sample also takes all rows of some values of each column.  For the same reason
a set with a column of mostly different values, like an ID, is counted over the
rows whose value of that column occurs again: no other row can refute it.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import combinations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.lineage import as_table
from shopfloor.sources import tables

SAMPLE_ROWS = 5_000
RESULT = (
    "KIND STRING, TABLE_NAME STRING, COLUMNS ARRAY<STRING>, OTHER_TABLE STRING, OTHER_COLUMN STRING, SHARE DOUBLE"
)


def column_dependencies(spark: SparkSession, base_dir: str, min_share: float = 0.8) -> DataFrame:
    """Smallest column sets that determine a column, and text columns whose values mostly occur in another.

    KIND 'determines': rows equal in COLUMNS are equal in OTHER_COLUMN, null
    counting as a value; a column with one value throughout needs no COLUMNS.
    KIND 'contained': SHARE of the distinct values of COLUMNS, at least
    ``min_share``, occur in OTHER_COLUMN.
    """
    data = {
        "person_csv": tables.people(spark, base_dir),
        "item_csv": tables.items(spark, base_dir),
        "txn_csv": tables.transactions(spark, base_dir),
    }
    rows = [
        ("determines", name, sorted(columns), name, other, None)
        for name, table in data.items() for columns, other in determining_columns(table)
    ]
    rows += [("contained", a[0], [a[1]], b[0], b[1], share) for a, b, share in contained_columns(data, min_share)]
    return spark.createDataFrame(rows, RESULT)


def determining_columns(table: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[tuple[frozenset[str], str]]:
    """(columns, other column) for every smallest set of columns that determines another column."""
    n_rows = table.count()
    sample = refuting_sample(table, n_rows, sample_rows)

    @cache
    def in_sample(columns: frozenset[str]) -> int:
        return len({tuple(row[c] for c in columns) for row in sample})

    repeats = {} if n_rows <= sample_rows else repeated_rows(table, n_rows)

    def key_column(columns: frozenset[str]) -> str | None:
        return next((c for c in repeats if c in columns), None)

    counts: dict[tuple[str | None, frozenset[str]], int] = {}
    found: list[tuple[frozenset[str], str]] = []
    for size in range(len(table.columns)):
        still_open = [
            (key_column(columns), columns, other)
            for columns in map(frozenset, combinations(table.columns, size))
            for other in table.columns
            if other not in columns
            and not any(known == other and less <= columns for less, known in found)
            and in_sample(columns) == in_sample(columns | {other})
        ]
        for key in {key for key, _, _ in still_open}:
            wanted = {s for k, columns, other in still_open if k == key for s in (columns, columns | {other})}
            wanted = {s for s in wanted if (key, s) not in counts}
            new = distinct_counts(repeats.get(key, table), wanted - {frozenset()}) | {frozenset(): min(1, n_rows)}
            counts |= {(key, s): n for s, n in new.items()}
        found += [
            (columns, other) for key, columns, other in still_open
            if counts[key, columns] == counts[key, columns | {other}]
        ]
    return found


def repeated_rows(table: DataFrame, n_rows: int) -> dict[str, DataFrame]:
    """For columns of mostly different values, the most varied first: the rows whose value occurs again."""
    distinct = table.agg(*[F.approx_count_distinct(c).alias(c) for c in table.columns]).first().asDict()
    varied = sorted((c for c in distinct if distinct[c] > n_rows / 2), key=lambda c: -distinct[c])
    repeats = {}
    for c in varied:
        again = table.groupBy(F.col(c).alias("_again")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_again")
        rows = table.join(bounded_broadcast(again), F.col(c).eqNullSafe(F.col("_again")), "left_semi")
        repeats[c] = as_table(rows, "repeated-values")
    return repeats


def refuting_sample(table: DataFrame, n_rows: int, sample_rows: int) -> list[Row]:
    """Some ``sample_rows`` random rows, and for each column as many that share its values."""
    if n_rows <= sample_rows:
        return table.collect()
    parts = [table.sample(sample_rows / n_rows, seed=1)]
    one_in = F.lit(n_rows // sample_rows)
    parts += [table.where(F.pmod(F.xxhash64(c), one_in) == 0).limit(sample_rows) for c in table.columns]
    return reduce(DataFrame.union, parts).distinct().collect()


def distinct_counts(table: DataFrame, column_sets: set[frozenset[str]]) -> dict[frozenset[str], int]:
    """How many different rows ``table`` has in each of ``column_sets``, in one job."""
    if not column_sets:
        return {}
    names = table.columns
    # The id of a grouping set has a bit for every column left out, the last column lowest.
    ids = {sum(1 << i for i, c in enumerate(reversed(names)) if c not in s): s for s in column_sets}
    groups = table.groupingSets([[F.col(c) for c in names if c in s] for s in column_sets], *names)
    per_set = groups.agg(F.grouping_id().alias("_set")).groupBy("_set").count().collect()
    return dict.fromkeys(column_sets, 0) | {ids[r["_set"]]: r["count"] for r in per_set}


def contained_columns(
    data: dict[str, DataFrame], min_share: float
) -> list[tuple[tuple[str, str], tuple[str, str], float]]:
    """(column, other column, share) where at least ``min_share`` of a text column's values occur in the other.

    Each distinct value carries one bit for every column it occurs in, so all
    columns are compared after a single shuffle of the values.
    """
    places = [(name, c) for name, table in data.items() for c, kind in table.dtypes if kind == "string"]
    bits = {place: 1 << i for i, place in enumerate(places)}
    values = reduce(DataFrame.unionByName, (
        table.select(F.explode(F.array(*[
            F.struct(F.col(c).alias("value"), F.lit(bits[name, c]).cast("long").alias("place"))
            for c, kind in table.dtypes if kind == "string"
        ])).alias("v")).select("v.*")
        for name, table in data.items()
    ))
    found_in = values.where(F.col("value").isNotNull()).groupBy("value").agg(F.bit_or("place").alias("places"))
    counts = {r["places"]: r["count"] for r in found_in.groupBy("places").count().collect()}

    def holding(mask: int) -> int:
        return sum(n for places, n in counts.items() if places & mask == mask)

    shares = [
        (a, b, holding(bits[a] | bits[b]) / holding(bits[a]))
        for a in places if holding(bits[a]) for b in places if a != b
    ]
    return [x for x in shares if x[2] >= min_share]
