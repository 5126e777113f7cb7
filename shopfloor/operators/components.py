"""Connected components of a graph given as a table of links.

Every round points each node's larger neighbours at the smallest node it
knows, then each node at the smallest of its smaller neighbours.  Rounds grow
with the logarithm of a component's diameter, not with the diameter, and go
on until no link changes.  Minimums are combined map-side, so a node with a
large share of all links adds one partial row per task.  In the joins the links
of such a node are spread over ``SALTS`` parts: in a large component nearly all
links end at its smallest node.  The joins are merge joins: links repeat few
values, so their files look small enough to broadcast long after their rows are
not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.joins import hot_keys
from shopfloor.operators.lineage import as_table

SALTS = 64
SPREAD_FROM_LINKS = 1_000_000


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every linked node.

    Links with a null end or with two equal ends are ignored: a node without
    any other link does not appear.
    """
    edges = links.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("node"), F.least(left, right).alias("component")
    )
    edges = as_table(edges.distinct(), "components")
    state = _state(edges)
    while True:
        hubs = _hubs(edges) if state[0] >= SPREAD_FROM_LINKS else []
        edges = as_table(_small_star(_large_star(edges, hubs), hubs).distinct(), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _hubs(edges: DataFrame) -> list:
    """The few nodes at which a large share of all links end."""
    return [r[0] for r in hot_keys(edges.select(F.explode(F.array("node", "component")).alias("end")), "end").collect()]


def _with_lowest(links: DataFrame, lowest: DataFrame, key: str, other: str, hubs: list) -> DataFrame:
    """``links`` with the row of ``lowest`` for their ``key``; the links of hubs are dealt by their other end."""
    if not hubs:
        return links.join(lowest.hint("merge"), key)

    def salt(of_hub: Column, of_others: Column) -> Column:
        return F.when(F.col(key).isin(hubs), of_hub).otherwise(of_others)

    dealt = links.withColumn("salt", salt(F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int"), F.lit(0)))
    copies = F.explode(salt(F.sequence(F.lit(0), F.lit(SALTS - 1)), F.array(F.lit(0))))
    return dealt.join(lowest.withColumn("salt", copies).hint("merge"), [key, "salt"]).drop("salt")


def _large_star(edges: DataFrame, hubs: list = ()) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.union(edges.select("component", "node")).toDF("centre", "other")
    lowest = both.groupBy("centre").agg(F.min("other").alias("low")).select(
        "centre", F.least("centre", "low").alias("component")
    )
    larger = both.where(F.col("other") > F.col("centre"))
    return _with_lowest(larger, lowest, "centre", "other", hubs).select(F.col("other").alias("node"), "component").distinct()


def _small_star(edges: DataFrame, hubs: list = ()) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("component").alias("low"))
    moved = _with_lowest(edges, lowest, "node", "component", hubs).where(F.col("component") != F.col("low"))
    return moved.select(F.col("component").alias("node"), F.col("low").alias("component")).union(lowest)


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.pmod(mark, F.lit(1 << 31)))).first())
