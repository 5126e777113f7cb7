from itertools import combinations

import pyarrow.parquet as pq
import pytest

from shopfloor.plans import dependencies
from shopfloor.plans.dependencies import column_dependencies, determining_columns

TABLES = ["person_csv", "item_csv", "txn_csv"]


def brute_force(base_dir, min_share):
    """Every rule, by comparing the sets of values of all column sets."""
    rows, values = set(), {}
    for name in TABLES:
        table = pq.read_table(f"{base_dir}/{name}.parquet")
        data = table.to_pydict()
        distinct = {
            s: len(set(zip(*(data[c] for c in s)))) if s else min(1, table.num_rows)
            for k in range(len(data) + 1) for s in combinations(sorted(data), k)
        }
        rules = [(s, c) for s in distinct for c in data if c not in s and distinct[s] == distinct[tuple(sorted((*s, c)))]]
        rows |= {("determines", name, s, name, c, None) for s, c in rules
                 if not any(o == c and set(less) < set(s) for less, o in rules)}
        values |= {(name, c): set(v) - {None} for c, v in data.items() if c != "FILE_TIME"}
    for a, x in values.items():
        for b, y in values.items():
            if a != b and x and len(x & y) / len(x) >= min_share:
                rows.add(("contained", a[0], (a[1],), *b, len(x & y) / len(x)))
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_brute_force(spark, request, which):
    base = request.getfixturevalue(which)
    found = [(r[0], r[1], tuple(r[2]), *r[3:]) for r in column_dependencies(spark, base).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(base, 0.8)


def test_nulls_constants_and_empty_tables(spark):
    table = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, None, "x"), (None, 5, "x")], "a int, b int, c string")
    expected = {(frozenset(), "c"), (frozenset("a"), "b")}
    assert set(determining_columns(table)) == expected
    assert set(determining_columns(table, sample_rows=1)) == expected
    assert set(determining_columns(table.limit(0))) == {(frozenset(), c) for c in "abc"}


def test_hardly_any_rows_are_counted_again_for_sets_with_an_id(spark, monkeypatch):
    # Made-up purchases: one id in a hundred comes twice, once with another buyer; nulls are values like any other.
    table = spark.range(20_000).selectExpr(
        "if(id % 100 = 0, id + 1, id) AS id", "hash(id) % 4000 AS buyer", "hash(id, 1) % 300 AS product",
        "if(id < 3, null, id) AS line", "id % 7 AS day", "id % 7 + 1 AS next_day",
    )
    counted, plain = [], dependencies.distinct_counts

    def recorded(part, column_sets):
        counted.append(part.count() * len(column_sets))
        return plain(part, column_sets)

    monkeypatch.setattr(dependencies, "distinct_counts", recorded)
    found = set(determining_columns(table, sample_rows=1_000))
    assert {(frozenset({"day"}), "next_day"), (frozenset({"next_day"}), "day")} <= found
    assert not any(columns in ({"id"}, {"line"}) for columns, _ in found)
    assert sum(counted) < 15 * table.count()
