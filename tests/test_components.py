import random

from pyspark.sql import functions as F

from shopfloor.operators import components
from shopfloor.operators.components import _large_star, _small_star, connected_components
from shopfloor.operators.joins import bounded_broadcast


def test_long_chain_is_one_component(spark):
    order = list(range(2001))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(5000, 5001), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**dict.fromkeys(range(2001), 0), 5000: 5000, 5001: 5000}


def test_broadcast_side_is_read_anew_after_its_table_changes(spark, scratch_dir):
    path = f"{scratch_dir}/side"
    for value in ("old", "new"):
        spark.createDataFrame([(1, value)], "k int, v string").write.mode("overwrite").parquet(path)
        assert bounded_broadcast(spark.read.parquet(path)).first().v == value


def test_links_are_never_broadcast(spark, capsys):
    links = spark.range(100).select((F.col("id") + 1).alias("node"), F.col("id").alias("component"))
    _small_star(_large_star(links)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_links_of_a_hub_are_spread(spark, monkeypatch, capsys):
    monkeypatch.setattr(components, "SPREAD_FROM_LINKS", 1)
    pairs = [(0, i) for i in range(1, 700)] + [(i, i + 1000) for i in range(1, 700)] + [(5000 + i, 6000) for i in range(9)]
    links = spark.createDataFrame(pairs, "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    whole = {n for pair in pairs for n in pair}
    assert found == {n: 0 if n < 5000 else 5000 for n in whole}
    edges = links.toDF("component", "node")
    assert 0 in components._hubs(edges)
    _small_star(_large_star(edges, [0]), [0]).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(centre" in plan and "salt" in plan and "Broadcast" not in plan
