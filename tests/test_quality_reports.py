import pytest

from shopfloor.plans import quality as q
from shopfloor.sources.targets import FolderTarget
from tests.oracle import assert_same, duck, spark_rows

REPORTS = [
    (q.file_row_cap_check, q.FILE_ROW_CAP_CHECK_SQL),
    (q.duplicate_files, q.DUPLICATE_FILES_SQL),
    (q.duplicate_transaction_ids, q.DUPLICATE_TRANSACTION_IDS_SQL),
    (q.transactions_dedup, q.TRANSACTIONS_DEDUP_SQL),
    (q.orphan_transactions, q.ORPHAN_TRANSACTIONS_SQL),
    (q.unused_people, q.UNUSED_PEOPLE_SQL),
    (q.unused_items, q.UNUSED_ITEMS_SQL),
    (q.transaction_integrity_report, q.TRANSACTION_INTEGRITY_REPORT_SQL),
    (q.title_gender_mismatch, q.TITLE_GENDER_MISMATCH_SQL),
    (q.name_token_profile, q.NAME_TOKEN_PROFILE_SQL),
    (q.gender_values_profile, q.GENDER_VALUES_PROFILE_SQL),
    (q.age_outliers, q.AGE_OUTLIERS_SQL),
    (q.uuid_format_check, q.UUID_FORMAT_CHECK_SQL),
    (q.people_quarantine, q.PEOPLE_QUARANTINE_SQL),
    (q.items_quarantine, q.ITEMS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("query,sql", REPORTS, ids=[f.__name__ for f, _ in REPORTS])
def test_report_matches_sql(spark, request, which, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base, sql))


def test_clean_and_failing_rows_are_written_apart(spark, odd, scratch_dir):
    target = FolderTarget(spark, scratch_dir)
    for job, name in ((q.people_quarantine, "people"), (q.items_quarantine, "items")):
        rows = job(spark, odd, root=scratch_dir)
        bad = target.read(f"{name}_quarantine")
        assert target.read(name).count() == rows.where("REASON IS NULL").count() > 0
        assert_same(bad.select(rows.columns), spark_rows(rows.where("REASON IS NOT NULL")))
    found = q.transactions_dedup(spark, odd, root=scratch_dir)
    assert found.count() == target.read("distinct_transactions").count() > 0


def test_duplicate_files_sees_null_positions(spark):
    # Two files whose rows differ only in which column is null are not copies.
    rows = [
        ("a", None, "x", "f1.csv"),
        (None, "a", "x", "f2.csv"),
        ("a", None, "x", "f3.csv"),
    ]
    df = spark.createDataFrame(rows, "ID STRING, PERSON_ID STRING, ITEM_ID STRING, SRC_FILE STRING")
    df = df.withColumn("FILE_TIME", __import__("pyspark.sql.functions", fromlist=["F"]).current_timestamp())
    fp = q.content_fingerprints(df, ["ID", "PERSON_ID", "ITEM_ID"]).collect()
    by_file = {r["SRC_FILE"]: (r["H1"], r["H2"]) for r in fp}
    assert by_file["f1.csv"] == by_file["f3.csv"]
    assert by_file["f1.csv"] != by_file["f2.csv"]
