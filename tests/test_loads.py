import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shopfloor.plans import feeds as feed_plans
from shopfloor.plans import loads
from shopfloor.sources import csv as csv_io
from shopfloor.sources.targets import FolderTarget
from tests.oracle import assert_same, duck


def _write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    if mtime is not None:
        ts = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))


def _people_dir(root):
    d = os.path.join(root, "person")
    # Made-up people for the test.
    _write(os.path.join(d, "a.csv"),
           "ID,TITLE,NAME,AGE,GENDER\n1,Ms,Ada Byron,36,female\n2,Mr,Mary Ann Lee,42.7,male\n"
           "3,Mr,Cher,abc,male\n4,Dr,Al  Bo, 37 ,F\n5,,,,\n", dt.datetime(2026, 3, 10))
    _write(os.path.join(d, "b.csv"),
           "id,title,name,age,gender\n1,Mrs,Ada Lovelace,37,female\n6,Mx, Al,+7,m\n",
           dt.datetime(2026, 4, 10))
    _write(os.path.join(d, ".hidden.csv"), "ID,TITLE,NAME,AGE,GENDER\n9,Mr,X Y,1,male\n")
    _write(os.path.join(d, "_tmp-1.csv"), "ID,TITLE,NAME,AGE,GENDER\n9,Mr,X Y,1,male\n")
    _write(os.path.join(d, "notes.txt"), "not data\n")
    _write(os.path.join(d, "archive", "old.csv"), "ID,TITLE,NAME,AGE,GENDER\n9,Mr,X Y,1,male\n")
    return d


def test_people_load_splits_casts_and_ignores_other_files(spark, scratch_dir):
    d = _people_dir(scratch_dir)
    target = FolderTarget(spark, os.path.join(scratch_dir, "db"))
    loads.load_people(spark, d, target)
    loads.load_people(spark, d, target)
    rows = {(r["ID"], r["NAME"]): r for r in target.read("people").collect()}
    assert len(rows) == 7
    assert rows[("2", "Mary Ann Lee")]["LAST_NAME"] == "Ann"
    assert rows[("2", "Mary Ann Lee")]["AGE"] == 42
    assert rows[("3", "Cher")]["LAST_NAME"] is None and rows[("3", "Cher")]["AGE"] is None
    assert rows[("4", "Al  Bo")]["LAST_NAME"] == "" and rows[("4", "Al  Bo")]["AGE"] == 37
    assert rows[("6", " Al")]["FIRST_NAME"] == "" and rows[("6", " Al")]["AGE"] == 7
    assert rows[("5", None)]["TITLE"] is None and rows[("5", None)]["FIRST_NAME"] is None


def test_reordered_header_fails_and_empty_directory_is_an_error(spark, scratch_dir):
    d = os.path.join(scratch_dir, "person")
    _write(os.path.join(d, "a.csv"), "ID,NAME,TITLE,AGE,GENDER\n1,Ada Byron,Ms,36,female\n")
    target = FolderTarget(spark, os.path.join(scratch_dir, "db"))
    with pytest.raises(Exception):
        loads.load_people(spark, d, target)
    assert not target.exists("people")
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(csv_io.EmptyDirectoryError):
        loads.load_people(spark, empty, target)


def test_append_batches_and_create_if_absent(spark, scratch_dir):
    d = _people_dir(scratch_dir)
    target = FolderTarget(spark, os.path.join(scratch_dir, "db"))
    loads.load_people_in_two_batches(spark, d, target, dt.datetime(2026, 4, 1))
    assert target.read("people").count() == 7
    items = os.path.join(scratch_dir, "item")
    _write(os.path.join(items, "i.csv"), "ID,PRICE,CATEGORY\n007,1.0,Snacks\n008,free,\n")
    assert loads.load_items_if_absent(spark, items, target)
    _write(os.path.join(items, "j.csv"), "ID,PRICE,CATEGORY\n009,2.5,Teas\n")
    assert not loads.load_items_if_absent(spark, items, target)
    got = sorted((r["ID"], r["PRICE"], r["CATEGORY"]) for r in target.read("items").collect())
    assert got == [("007", 1.0, "Snacks"), ("008", None, None)]


def test_incremental_load_survives_a_stop(spark, scratch_dir):
    d = os.path.join(scratch_dir, "transaction")
    _write(os.path.join(d, "t1.csv"), "ID,PERSON_ID,ITEM_ID\na,p,007\na,p,007\n")
    target = FolderTarget(spark, os.path.join(scratch_dir, "db"))
    loads.load_transactions_incrementally(spark, d, target)
    _write(os.path.join(d, "t2.csv"), "ID,PERSON_ID,ITEM_ID\nb,,008\n")
    # A run that stops after writing its data but before committing it.
    target.stage("transactions", spark.createDataFrame([("x", "y", "z", "t2.csv")],
                                                      "ID STRING, PERSON_ID STRING, ITEM_ID STRING, SRC_FILE STRING"))
    loads.load_transactions_incrementally(spark, d, target)
    loads.load_transactions_incrementally(spark, d, target)
    got = sorted(tuple(r) for r in target.read("transactions").collect())
    assert got == [("a", "p", "007", "t1.csv"), ("a", "p", "007", "t1.csv"), ("b", None, "008", "t2.csv")]


def test_resumable_load_skips_finished_tables(spark, scratch_dir):
    _people_dir(scratch_dir)
    _write(os.path.join(scratch_dir, "item", "i.csv"), "ID,PRICE,CATEGORY\n007,1.0,Snacks\n")
    _write(os.path.join(scratch_dir, "transaction", "t.csv"), "ID,PERSON_ID,ITEM_ID\na,1,007\n")
    target = FolderTarget(spark, os.path.join(scratch_dir, "db"))
    target.replace("people", loads.transformed(spark, os.path.join(scratch_dir, "person"), "person"), run="r1")
    report = loads.load_dataset_resumable(spark, scratch_dir, target, run="r1")
    assert sorted(tuple(r) for r in report.collect()) == [("items", 1), ("people", 7), ("transactions", 1)]
    assert target._log("people").count() == 1


def test_appends_after_a_replace_are_read_with_it(spark, scratch_dir):
    target = FolderTarget(spark, scratch_dir)
    assert not target.exists("t") and not target.committed_by("t", "r0")
    for i, write in enumerate([target.append, target.append, target.replace, target.append]):
        write("t", spark.createDataFrame([(i,)], "N INT"), run=f"r{i}")
    assert sorted(r.N for r in target.read("t").collect()) == [2, 3]
    assert target.exists("t") and target.committed_by("t", "r0") and not target.committed_by("t", "r9")


def test_reconciliation_counts_the_loaded_tables(spark, odd, scratch_dir):
    target = FolderTarget(spark, scratch_dir)
    for row in loads.load_reconciliation(spark, odd, root=scratch_dir).collect():
        assert row.SOURCE_ROWS == row.LOADED_ROWS == target.read(row.TABLE_NAME).count()


def test_write_csv_fills_files_exactly_and_round_trips(spark, scratch_dir):
    df = spark.range(0, 12_001, numPartitions=4).select(
        F.col("id").cast("string").alias("ID"),
        F.when(F.col("id") == 5, F.lit("x,y")).when(F.col("id") == 6, F.lit(" pad ")).alias("NAME"),
    )
    out = os.path.join(scratch_dir, "out")
    csv_io.write_csv(df, out, max_rows=5_000)
    files = sorted(f for f in os.listdir(out) if f.endswith(".csv"))
    sizes = sorted(sum(1 for _ in open(os.path.join(out, f))) - 1 for f in files)
    assert sizes == [2_001, 5_000, 5_000]
    back = csv_io.read_csv(spark, out)
    assert back.count() == 12_001
    vals = {r["ID"]: r["NAME"] for r in back.where(F.col("ID").isin("5", "6", "7")).collect()}
    assert vals == {"5": "x,y", "6": " pad ", "7": None}


def test_any_text_survives_a_csv_file(spark, scratch_dir):
    # Texts made up to break careless CSV code.
    texts = ["two\nlines", "\r\n", "\r", 'say "hi"', '"', '""', "a\\", '\\"', "a,b\\", ",", " x ", "é\u2028", "#c", "\n", "ID"]
    rows = spark.createDataFrame([(str(i), t, "end") for i, t in enumerate(texts)], "ID STRING, NAME STRING, LAST STRING")
    out = os.path.join(scratch_dir, "out")
    csv_io.write_csv(rows, out, max_rows=4)
    want = {(str(i), t, "end") for i, t in enumerate(texts)}
    assert {tuple(r) for r in csv_io.read_csv(spark, out, spans_lines=True).collect()} == want
    back = csv_io.read_csv_directory(spark, out, rows.columns, check_header=True, spans_lines=True)
    assert {tuple(r) for r in back.collect()} == want


@pytest.mark.parametrize("exact_fill", [True, False])
def test_no_rows_leave_no_file(spark, scratch_dir, exact_fill):
    out = os.path.join(scratch_dir, "out")
    csv_io.write_csv(spark.range(3).where("id > 5").selectExpr("string(id) AS ID"), out, exact_fill=exact_fill)
    assert not os.path.exists(out)
    with pytest.raises(csv_io.EmptyDirectoryError):
        csv_io.read_csv_directory(spark, out, ["ID"])


def test_write_csv_puts_many_full_files_in_one_task(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    csv_io.write_csv(spark.range(0, 40_050, numPartitions=3).selectExpr("string(id) AS ID"), out, max_rows=1_000)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    sizes = sorted(sum(1 for _ in open(os.path.join(out, f))) - 1 for f in files)
    assert sizes == [50] + [1_000] * 40
    assert len({f.split("-")[1] for f in files}) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert csv_io.read_csv(spark, out).distinct().count() == 40_050


def test_csv_header_flag(spark, scratch_dir):
    p = os.path.join(scratch_dir, "f.csv")
    _write(p, "A,B\n1,2\n")
    assert csv_io.read_csv(spark, p, "false").columns == ["_c0", "_c1"]
    assert csv_io.read_csv(spark, p, "true").columns == ["A", "B"]
    with pytest.raises(ValueError):
        csv_io.read_csv(spark, p, "yes")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_merges_and_reconciliation_match_sql(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    assert_same(loads.people_upsert(spark, base, os.path.join(scratch_dir, "a")),
                duck(base, loads.PEOPLE_UPSERT_SQL))
    assert_same(loads.item_catalogue_refresh(spark, base, os.path.join(scratch_dir, "b")),
                duck(base, feed_plans.ITEM_CATALOGUE_REFRESH_SQL))
    assert_same(loads.people_append_load(spark, base, os.path.join(scratch_dir, "c")),
                duck(base, loads.PEOPLE_APPEND_LOAD_SQL))
    assert_same(loads.transactions_incremental_load(spark, base, os.path.join(scratch_dir, "d")),
                duck(base, loads.TRANSACTIONS_INCREMENTAL_LOAD_SQL))
    assert_same(loads.load_reconciliation(spark, base), duck(base, loads.LOAD_RECONCILIATION_SQL))
