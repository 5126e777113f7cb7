import pytest

from shopfloor.plans import repair
from shopfloor.sources.targets import FolderTarget
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repaired_transactions_match_sql(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    expected = duck(base, repair.TRANSACTIONS_REPAIR_SQL)
    assert_same(repair.transactions_repair(spark, base, scratch_dir), expected)
    target = FolderTarget(spark, scratch_dir)
    assert target.read("transactions").count() == sum(row[3] for row in expected.rows)
    assert target.read("transactions_quarantine").count() == sum(not row[3] for row in expected.rows)
    log = target.read("key_repairs").collect()
    assert log and all(r.OLD != r.NEW and r.OLD.strip(" ").lower() == r.NEW.strip(" ").lower() for r in log)


def test_a_key_alike_to_several_stays(spark):
    keys = spark.createDataFrame([(k,) for k in ("ab", "AB ", " x", "X", "é", "É", "none", None)], "K STRING")
    known = spark.createDataFrame([(k,) for k in ("Ab", "aB", "x", "x", "É")], "K STRING")
    found = {r.OLD: (r.NEW, r.KNOWN) for r in repair.repaired_keys(keys, known).collect()}
    assert found == {
        "ab": ("ab", False), "AB ": ("AB ", False), " x": ("x", True), "X": ("x", True),
        "é": ("é", False), "É": ("É", True), "none": ("none", False),
    }


def test_rows_stay_in_place_for_a_short_list_of_odd_keys(spark, monkeypatch):
    rows = spark.createDataFrame([(k,) for k in ("a", "a", "B", "zz", None)], "K STRING")
    odd = spark.createDataFrame([("B", "b", True), ("zz", "zz", False)], "OLD STRING, NEW STRING, KNOWN BOOLEAN")
    expected = [(None, False), ("a", True), ("a", True), ("b", True), ("zz", False)]
    short = repair.with_repaired(rows, odd, "K")
    assert "hashpartitioning" not in short._jdf.queryExecution().toString()
    monkeypatch.setattr(repair, "DEFAULT_BROADCAST_ROWS", 0)
    for result in (short, repair.with_repaired(rows, odd, "K")):
        assert sorted(((r.NEW_K, r.KNOWN_K) for r in result.collect()), key=lambda r: r[0] or "") == expected
