"""Market-basket analysis: co-purchases, frequent itemsets, rules, similar
buyers, product centrality and connected components.

A basket is the set of distinct products one buyer purchased (distinct
purchases with both keys known).
"""

from __future__ import annotations

import itertools
import math

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.operators.baskets import basket_items, frequent_pairs, pairs_within_groups, similar_set_candidates
from shopfloor.operators.components import connected_components
from shopfloor.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, hot_key_join
from shopfloor.operators.lineage import as_table, materialise
from shopfloor.operators.versions import distinct_purchases
from shopfloor.sources import tables


def _baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return basket_items(distinct_purchases(tables.transactions(spark, base_dir)))


def _buyers_per_item(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("N"))


_BASKETS_SQL = """
p AS (SELECT DISTINCT ID, PERSON_ID, ITEM_ID FROM txn_csv),
b AS (SELECT DISTINCT PERSON_ID, ITEM_ID FROM p WHERE PERSON_ID IS NOT NULL AND ITEM_ID IS NOT NULL),
n AS (SELECT ITEM_ID, count(*) AS c FROM b GROUP BY ITEM_ID)"""


# ---------------------------------------------------------------- co-purchases


def co_purchase_pairs(spark: SparkSession, base_dir: str, min_buyers: int = 10) -> DataFrame:
    """Product pairs bought together by at least ``min_buyers`` buyers, with their Jaccard index.

    Pairs are counted without listing those of the largest baskets (see
    ``frequent_pairs``).
    """
    baskets = materialise(_baskets(spark, base_dir), "baskets")
    per_item = _buyers_per_item(baskets)
    pairs = frequent_pairs(baskets, min_buyers)
    n = bounded_broadcast(per_item)
    na = n.select(F.col("ITEM_ID").alias("ITEM_A"), F.col("N").alias("NA"))
    nb = n.select(F.col("ITEM_ID").alias("ITEM_B"), F.col("N").alias("NB"))
    return pairs.join(na, "ITEM_A").join(nb, "ITEM_B").select(
        "ITEM_A", "ITEM_B", "BUYERS",
        (F.col("BUYERS") / (F.col("NA") + F.col("NB") - F.col("BUYERS"))).alias("JACCARD"),
    )


CO_PURCHASE_PAIRS_SQL = f"""
WITH {_BASKETS_SQL},
pr AS (SELECT x.ITEM_ID AS ITEM_A, y.ITEM_ID AS ITEM_B, count(*) AS BUYERS
       FROM b x JOIN b y ON x.PERSON_ID = y.PERSON_ID AND x.ITEM_ID < y.ITEM_ID
       GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT ITEM_A, ITEM_B, BUYERS::BIGINT AS BUYERS, BUYERS / (na.c + nb.c - BUYERS)::DOUBLE AS JACCARD
FROM pr JOIN n na ON na.ITEM_ID = ITEM_A JOIN n nb ON nb.ITEM_ID = ITEM_B
"""


# ---------------------------------------------------------------- itemsets and rules


def frequent_itemset_table(baskets: DataFrame, min_support: float) -> tuple[DataFrame, int]:
    """Frequent itemsets (ITEMS sorted, SIZE, SUPPORT) and the basket count.

    Spark's parallel FP-growth does the mining.  Products below the support
    threshold cannot be in any frequent itemset, so they are dropped before
    baskets become item arrays; every basket still counts towards the total.
    """
    n_baskets = baskets.select("PERSON_ID").distinct().count()
    min_count = math.ceil(min_support * n_baskets)
    per_item = _buyers_per_item(baskets)
    frequent = bounded_broadcast(
        per_item.where(F.col("N") >= min_count).select("ITEM_ID").withColumn("_f", F.lit(True))
    )
    arrays = (
        baskets.join(frequent, "ITEM_ID", "left")
        .groupBy("PERSON_ID")
        .agg(F.collect_set(F.when(F.col("_f"), F.col("ITEM_ID"))).alias("items"))
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(arrays)
    sets = model.freqItemsets.select(
        F.array_sort("items").alias("ITEMS"),
        F.size("items").cast("int").alias("SIZE"),
        F.col("freq").cast("bigint").alias("SUPPORT"),
    )
    return sets, n_baskets


def frequent_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.01) -> DataFrame:
    """All product sets that at least ``min_support`` of baskets contain."""
    sets, _ = frequent_itemset_table(_baskets(spark, base_dir), min_support)
    return sets


def association_rules(
    spark: SparkSession, base_dir: str, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Rules 'buyers of ANTECEDENT also buy CONSEQUENT' with confidence and lift.

    Every frequent itemset of two or more products yields one candidate rule
    per product it holds; confidence and lift come from the supports of the
    itemset, its antecedent and its consequent, all in the itemset table.
    """
    sets, n_baskets = frequent_itemset_table(_baskets(spark, base_dir), min_support)
    sets = materialise(sets, "itemsets")
    candidates = sets.where(F.col("SIZE") >= 2).select(
        "ITEMS", "SUPPORT", F.explode("ITEMS").alias("CONSEQUENT")
    ).withColumn("ANTECEDENT", F.array_sort(F.array_except("ITEMS", F.array("CONSEQUENT"))))
    ante = sets.select(F.col("ITEMS").alias("ANTECEDENT"), F.col("SUPPORT").alias("A_SUP"))
    cons = sets.where(F.col("SIZE") == 1).select(
        F.col("ITEMS")[0].alias("CONSEQUENT"), F.col("SUPPORT").alias("C_SUP")
    )
    rules = candidates.join(ante, "ANTECEDENT").join(cons, "CONSEQUENT")
    confidence = F.col("SUPPORT") / F.col("A_SUP")
    return rules.select(
        "ANTECEDENT", "CONSEQUENT", "SUPPORT",
        confidence.alias("CONFIDENCE"),
        (confidence / (F.col("C_SUP") / F.lit(float(n_baskets)))).alias("LIFT"),
    ).where(F.col("CONFIDENCE") >= min_confidence)


# ---------------------------------------------------------------- similar buyers


def similar_buyers(
    spark: SparkSession,
    base_dir: str,
    min_items: int = 5,
    min_jaccard: float = 0.8,
) -> DataFrame:
    """Pairs of buyers whose baskets have a Jaccard index of at least ``min_jaccard``.

    Buyers with at least ``min_items`` products take part.  Two baskets at the
    threshold share several of their rarest products, so only buyers with such
    a combination in common are compared (``similar_set_candidates``), never all
    pairs, and no qualifying pair is missed.  Every candidate's index is then
    computed exactly from the baskets.
    """
    baskets = as_table(_baskets(spark, base_dir), "baskets")
    sizes = baskets.groupBy("PERSON_ID").agg(F.count(F.lit(1)).alias("K"))
    eligible = sizes.where(F.col("K") >= min_items)
    kept = as_table(baskets.join(eligible.select("PERSON_ID"), "PERSON_ID", "left_semi"), "similar-baskets")
    candidates = as_table(
        similar_set_candidates(kept, "PERSON_ID", "ITEM_ID", min_jaccard).select(
            F.col("A").alias("PERSON_A"), F.col("B").alias("PERSON_B"), "KA", "KB"
        ),
        "similar-candidates",
    )
    items_a = kept.select(F.col("PERSON_ID").alias("PERSON_A"), "ITEM_ID")
    items_b = kept.select(F.col("PERSON_ID").alias("PERSON_B"), "ITEM_ID")
    shared = (
        candidates.join(items_a, "PERSON_A")
        .join(items_b, ["PERSON_B", "ITEM_ID"])
        .groupBy("PERSON_A", "PERSON_B", "KA", "KB")
        .agg(F.count(F.lit(1)).alias("INTER"))
    )
    scored = shared.withColumn("JACCARD", F.col("INTER") / (F.col("KA") + F.col("KB") - F.col("INTER")))
    return scored.where(F.col("JACCARD") >= min_jaccard).select("PERSON_A", "PERSON_B", "JACCARD")


SIMILAR_BUYER_PAIRS_SQL = f"""
WITH {_BASKETS_SQL},
k AS (SELECT PERSON_ID, count(*) AS k FROM b GROUP BY PERSON_ID HAVING count(*) >= 5),
e AS (SELECT b.* FROM b JOIN k USING (PERSON_ID)),
i AS (SELECT x.PERSON_ID AS PERSON_A, y.PERSON_ID AS PERSON_B, count(*) AS inter
      FROM e x JOIN e y ON x.ITEM_ID = y.ITEM_ID AND x.PERSON_ID < y.PERSON_ID GROUP BY 1, 2)
SELECT PERSON_A, PERSON_B, inter / (ka.k + kb.k - inter)::DOUBLE AS JACCARD
FROM i JOIN k ka ON ka.PERSON_ID = PERSON_A JOIN k kb ON kb.PERSON_ID = PERSON_B
"""

SIMILAR_BUYERS_SQL = f"""
SELECT * FROM ({SIMILAR_BUYER_PAIRS_SQL}) WHERE JACCARD >= 0.8
"""


# ---------------------------------------------------------------- graph jobs


def item_copurchase_rank(
    spark: SparkSession,
    base_dir: str,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Stationary scores of a damped random walk on the weighted co-purchase graph.

    The graph's edges are never listed, as a basket has as many as it has pairs
    of products.  Each product of a basket sends every other one there an equal
    share of its score, so a step adds up the shares within each basket and
    gives every product the sum without its own: work in proportion to the
    purchases.  Products that share no basket spread their score evenly; as
    nothing else reaches them, their score is known from the start.

    The walk can go either way along every edge, so its eigenvalues are real and
    at most ``damping`` after damping.  Chebyshev's iteration uses that: each
    step also leans on the one before the last and needs less than a third of
    the steps of plain power iteration.  The score vector has one row per
    product (the bounded catalogue), so it is broadcast after one size check;
    the baskets stay distributed.  Every step stores its scores, which keeps the
    plans short.  The loop stops when no score moves by more than ``tolerance``
    relative to itself.
    """
    baskets = materialise(_baskets(spark, base_dir), "baskets")
    sizes = baskets.groupBy("PERSON_ID").agg(F.count(F.lit(1)).alias("K"))
    shared = baskets.join(sizes.where("K > 1"), "PERSON_ID")
    # WEIGHT, the sum of a product's edge weights, is null without edges.
    weights = shared.groupBy("ITEM_ID").agg(F.sum(F.col("K") - 1).alias("WEIGHT"))
    nodes = materialise(baskets.select("ITEM_ID").distinct().join(weights, "ITEM_ID", "left"), "rank-nodes")
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "ITEM_ID STRING, SCORE DOUBLE")
    least = (1 - damping) / (n - damping * nodes.where("WEIGHT IS NULL").count())
    shared = shared.select("PERSON_ID", "ITEM_ID").repartition("PERSON_ID").sortWithinPartitions("PERSON_ID")
    shared = shared.persist(StorageLevel.MEMORY_AND_DISK)
    scores = nodes.withColumn("SCORE", F.lit(least)).withColumn("BEFORE", F.lit(0.0))
    basket = Window.partitionBy("PERSON_ID")
    lean = 1.0
    for step in itertools.count(1):
        shares = scores.select("ITEM_ID", (F.col("SCORE") / F.col("WEIGHT")).alias("SHARE"))
        if n <= DEFAULT_BROADCAST_ROWS:
            shares = F.broadcast(shares)
        received = (
            shared.join(shares, "ITEM_ID")
            .select("ITEM_ID", (F.sum("SHARE").over(basket) - F.col("SHARE")).alias("SHARE"))
            .groupBy("ITEM_ID")
            .agg(F.sum("SHARE").alias("RECEIVED"))
        )
        plain = F.lit(least) + damping * F.coalesce("RECEIVED", F.lit(0.0))
        new = scores.join(received, "ITEM_ID", "left").select(
            "ITEM_ID", "WEIGHT", F.col("SCORE").alias("BEFORE"),
            F.when(F.col("WEIGHT").isNull(), F.lit(least))
            .otherwise(F.col("BEFORE") + lean * (plain - F.col("BEFORE"))).alias("SCORE"),
        )
        lean = 1 / (1 - damping**2 * lean / (2 if step == 1 else 4))
        scores = as_table(new, "rank-scores")
        if scores.agg(F.max(F.abs(F.col("SCORE") / F.col("BEFORE") - 1))).first()[0] < tolerance:
            break
    shared.unpersist()
    return scores.select("ITEM_ID", "SCORE")


def buyer_item_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the buyer-product graph, named by their least product.

    A leading digit tells products from buyers and sorts products first, so
    the least node of a component is its least product.
    """
    links = _baskets(spark, base_dir).select(
        F.concat(F.lit("0"), "ITEM_ID").alias("ITEM"), F.concat(F.lit("1"), "PERSON_ID").alias("PERSON")
    )
    nodes = connected_components(links, "ITEM", "PERSON").select(
        F.when(F.col("node").startswith("0"), "item").otherwise("person").alias("NODE_TYPE"),
        F.expr("substring(node, 2)").alias("NODE_ID"),
        F.expr("substring(component, 2)").alias("COMPONENT"),
    )
    sizes = nodes.groupBy("COMPONENT").agg(F.count(F.lit(1)).alias("COMPONENT_SIZE"))
    # Most nodes may be in one component.
    sized = hot_key_join(nodes, sizes, "COMPONENT", "COMPONENT", "inner")
    return sized.select("NODE_TYPE", "NODE_ID", "COMPONENT", "COMPONENT_SIZE")


def copurchase_triangles(spark: SparkSession, base_dir: str, min_buyers: int = 10) -> DataFrame:
    """Per product its links, the triangles it is part of, and how many of its possible triangles these are.

    Two products are linked when at least ``min_buyers`` baskets hold both.
    Each triangle is looked for from its product with the fewest links only, so
    a product linked to all others starts none, and no product starts more pairs
    than there are links.
    """
    baskets = as_table(basket_items(tables.transactions(spark, base_dir)), "baskets")
    links = as_table(frequent_pairs(baskets, min_buyers).select("ITEM_A", "ITEM_B"), "product-links")
    ends = links.select(F.explode(F.array("ITEM_A", "ITEM_B")).alias("ITEM_ID"))
    degrees = as_table(ends.groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("LINKS")), "link-counts")

    def rank(item: str) -> DataFrame:
        return degrees.select(F.col("ITEM_ID").alias(item), F.struct("LINKS", "ITEM_ID").alias(f"RANK_{item[-1]}"))

    ranked = links.join(rank("ITEM_A"), "ITEM_A").join(rank("ITEM_B"), "ITEM_B")
    outward = ranked.select(
        F.least("RANK_A", "RANK_B")["ITEM_ID"].alias("FROM_ID"), F.greatest("RANK_A", "RANK_B")["ITEM_ID"].alias("TO_ID")
    )
    open_pairs = pairs_within_groups(as_table(outward, "ranked-links"), "FROM_ID", "TO_ID")
    closed = open_pairs.join(links, (F.col("A") == F.col("ITEM_A")) & (F.col("B") == F.col("ITEM_B")))
    corners = closed.select(F.explode(F.array("FROM_ID", "A", "B")).alias("ITEM_ID"))
    triangles = corners.groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("N"))
    counted = degrees.join(triangles, "ITEM_ID", "left").withColumn("TRIANGLES", F.coalesce("N", F.lit(0)))
    possible = F.col("LINKS") * (F.col("LINKS") - 1) / 2
    return counted.select(
        "ITEM_ID", "LINKS", "TRIANGLES", F.when(F.col("LINKS") > 1, F.col("TRIANGLES") / possible).alias("CLUSTERING")
    )


COPURCHASE_TRIANGLES_SQL = """
WITH b AS (SELECT DISTINCT PERSON_ID, ITEM_ID FROM txn_csv WHERE PERSON_ID IS NOT NULL AND ITEM_ID IS NOT NULL),
l AS (SELECT x.ITEM_ID AS A, y.ITEM_ID AS B FROM b x JOIN b y USING (PERSON_ID) WHERE x.ITEM_ID <> y.ITEM_ID
      GROUP BY ALL HAVING count(*) >= 10),
t AS (SELECT p.A, count(*) / 2 AS N FROM l p JOIN l q ON p.B = q.A JOIN l r ON q.B = r.A AND r.B = p.A GROUP BY 1),
d AS (SELECT A, count(*) AS LINKS FROM l GROUP BY 1)
SELECT A AS ITEM_ID, LINKS::BIGINT AS LINKS, coalesce(N, 0)::BIGINT AS TRIANGLES,
       CASE WHEN LINKS > 1 THEN coalesce(N, 0) / (LINKS * (LINKS - 1) / 2.0)::DOUBLE END AS CLUSTERING
FROM d LEFT JOIN t USING (A)
"""
