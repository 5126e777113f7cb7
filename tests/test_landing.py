import pytest

from shopfloor.plans import landing as ld
from shopfloor.sources.targets import FolderTarget
from tests.oracle import assert_same, duck

REPORTS = [
    (ld.csv_file_scan, ld.CSV_FILE_SCAN_SQL),
    (ld.landing_directory_scan, ld.LANDING_DIRECTORY_SCAN_SQL),
    (ld.positional_union, ld.POSITIONAL_UNION_SQL),
    (ld.landing_file_inventory, ld.LANDING_FILE_INVENTORY_SQL),
    (ld.landing_header_check, ld.LANDING_HEADER_CHECK_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[q.__name__ for q, _ in REPORTS])
def test_landing_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base, sql))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path STRING, line_no INT, text STRING")


def test_scan_pads_cuts_and_skips(spark):
    lines = _lines(spark, [
        ("d/a.csv", 1, "\ufeffA,B\r"), ("d/a.csv", 2, "2"), ("d/a.csv", 3, "3,y,z"),
        ("d/a.csv", 4, "4,\r"), ("d/a.csv", 5, ""), ("d/n.txt", 1, "x"),
    ])
    got = sorted((r["LINE_NO"], r["FIELDS"]) for r in ld.scan_csv_lines(lines, "true").collect())
    assert got == [(2, ["2", None]), (3, ["3", "y"]), (4, ["4", None])]
    got = sorted((r["LINE_NO"], r["FIELDS"]) for r in ld.scan_csv_lines(lines, "false").collect())
    assert got[0] == (1, ["A", "B"])
    for other in ("True", False, None):
        with pytest.raises(ValueError):
            ld.scan_csv_lines(lines, other)


def test_directory_without_loadable_file_fails(spark):
    lines = _lines(spark, [
        ("l/x/transaction/a.csv", 1, "ID,PERSON_ID,ITEM_ID"), ("l/x/transaction/a.csv", 2, "t,p,i"),
        ("l/y/transaction/_tmp-1.csv", 1, "ID,PERSON_ID,ITEM_ID"),
        ("l/y/transaction/notes.txt", 1, "hello"),
    ])
    with pytest.raises(ld.NoLoadableFileError):
        ld.check_directories_have_files(lines, "transaction")
    ld.check_directories_have_files(lines.where("path like 'l/x/%'"), "transaction")


def test_header_check_is_exact(spark):
    lines = _lines(spark, [
        ("l/x/item/a.csv", 1, "ID,PRICE,CATEGORY\r"),
        ("l/x/item/b.csv", 1, "id,price,category"),
        ("l/x/person/c.csv", 1, "\ufeffID,TITLE,NAME,AGE,GENDER"),
        ("l/x/person/archive/d.csv", 1, "bad"),
    ])
    bad = sorted(r["PATH"] for r in ld.header_mismatches(lines).collect())
    assert bad == ["l/x/item/b.csv", "l/x/person/c.csv"]
    with pytest.raises(ld.UnexpectedHeaderError):
        ld.check_landing_headers(lines)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landed_drops_are_loaded_or_set_aside(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    rows = ld.landing_load(spark, base, root=scratch_dir)
    assert_same(rows, duck(base, ld.LANDING_LOAD_SQL))
    target = FolderTarget(spark, scratch_dir)
    loaded = {name: target.read(name).count() for name in (*ld.LOADED_COLUMNS, "landing_quarantine")}
    assert sum(loaded.values()) == rows.count()
    assert loaded["landing_quarantine"] == rows.where("REASON IS NOT NULL").count()
