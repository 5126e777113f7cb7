"""The joins that find and follow links between near copies."""

from pyspark.sql import functions as F

from shopfloor.llm.simhash import near_links


def test_links_are_found_without_broadcasting_fingerprints(spark, capsys):
    near_links(spark.range(100).select(F.col("id").alias("doc_id"), F.col("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
