import os
import shutil

from shopfloor.operators.lineage import as_table
from shopfloor.sources.targets import TableTarget, merge_latest
from shopfloor.sources.workspace import fresh_dir, remove_work_folders


class EmptyingTarget(TableTarget):
    """Drops a table before it writes the new rows, as a database overwrite does."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def exists(self, name):
        return os.path.exists(f"{self.root}/{name}")

    def read(self, name):
        return self.spark.read.parquet(f"{self.root}/{name}")

    def replace(self, name, df, run=None):
        shutil.rmtree(f"{self.root}/{name}", ignore_errors=True)
        df.write.parquet(f"{self.root}/{name}")


def test_a_merge_keeps_rows_when_the_table_is_dropped_first(spark, scratch_dir):
    target = EmptyingTarget(spark, scratch_dir)
    schema = "ID STRING, SINCE INT, NAME STRING"
    merge_latest(target, "people", spark.createDataFrame([("a", 1, "x"), ("b", 5, "y")], schema), "ID", ["SINCE"])
    merge_latest(target, "people", spark.createDataFrame([("b", 2, "old"), ("c", 3, "z")], schema), "ID", ["SINCE"])
    assert sorted(map(tuple, target.read("people").collect())) == [("a", 1, "x"), ("b", 5, "y"), ("c", 3, "z")]


def test_only_given_out_folders_are_removed(spark, monkeypatch):
    monkeypatch.setattr("shopfloor.sources.workspace._given_out", [])
    kept = f"{fresh_dir(spark, 'base')}-other"
    spark.range(3).write.parquet(kept)
    table = as_table(spark.range(5))
    assert table.count() == 5
    assert remove_work_folders(spark) == 1 and not os.path.exists(table.inputFiles()[0].removeprefix("file://"))
    assert spark.read.parquet(kept).count() == 3
