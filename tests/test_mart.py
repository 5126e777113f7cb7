import pytest
from pyspark.sql import functions as F

from shopfloor.plans import mart
from shopfloor.sources import tables
from shopfloor.sources.targets import FolderTarget
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_batches_end_in_the_totals_of_all_rows(spark, request, which, scratch_dir):
    base = request.getfixturevalue(which)
    assert_same(mart.sales_mart_refresh(spark, base, scratch_dir), duck(base, mart.SALES_MART_SQL))


def test_refresh_survives_stops_and_rewrites_only_what_changes(spark, odd, scratch_dir, monkeypatch):
    """Batches arrive in the wrong order, one is stopped between its tables and run again."""
    rows, items = tables.read_table(spark, odd, "txn_arrivals"), tables.items(spark, odd)
    target = FolderTarget(spark, scratch_dir)
    half = F.pmod(F.hash("SRC_FILE"), F.lit(2))
    mart.refresh_sales(target, "second half", rows.where(half == 1), items.where("CATEGORY IS NOT NULL").limit(50))
    with monkeypatch.context() as stopped:
        stopped.setattr(mart, "totals_of", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            mart.refresh_sales(target, "first half", rows.where(half == 0), items)
    for _ in range(2):
        mart.refresh_sales(target, "first half", rows.where(half == 0), items)
    found = mart.current_sales(target).withColumn("DAY", F.date_from_unix_date("DAY"))
    assert_same(found, duck(odd, mart.SALES_MART_SQL))
    before = target.read(mart.SALES).count()
    mart.refresh_sales(target, "the same rows again", rows, items)
    assert target.read(mart.SALES).count() == before
