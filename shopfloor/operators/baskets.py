"""Basket operators: pairs within groups, co-occurrence counting, similar sets.

A basket is the set of distinct products one buyer purchased, held as
(PERSON_ID, ITEM_ID) rows.  Nothing here collects a basket into one row
except where Spark's FP-growth needs item arrays; a basket is bounded by the
catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.joins import DEFAULT_MAX_HOT_KEYS, DEFAULT_SALTS, bounded_broadcast
from shopfloor.operators.lineage import as_table


def basket_items(purchases: DataFrame) -> DataFrame:
    """Distinct (PERSON_ID, ITEM_ID) of purchases where both are known."""
    return (
        purchases.where(F.col("PERSON_ID").isNotNull() & F.col("ITEM_ID").isNotNull())
        .select("PERSON_ID", "ITEM_ID")
        .distinct()
    )


def pairs_within_groups(
    df: DataFrame,
    group: str,
    member: str,
    carry: list[str] | None = None,
    salts: int = DEFAULT_SALTS,
    max_hot_groups: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """(group, A, B, ...) for every two members A < B of the same group.

    ``df`` holds one row per (group, member), plus the ``carry`` columns of
    the member, which come out suffixed ``_A`` and ``_B``.  The pairs are a
    self-join on ``group``; a group of k members yields k(k-1)/2 rows, so a
    group above ``1 / max_hot_groups`` of all rows is split ``salts`` ways by
    the hash of its left member, with its right-hand rows copied to every
    split.  The pair count itself is what the caller asked for; the split
    only keeps one large group from becoming one slow task.
    """
    carry = carry or []
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    total = df.count()
    threshold = max(1, total // max_hot_groups)
    hot = F.broadcast(sizes.where(F.col("_k") > threshold).select(F.col(group).alias("_hg")))
    marked = df.join(hot, F.col(group) == F.col("_hg"), "left").withColumn(
        "_hot", F.col("_hg").isNotNull()
    ).drop("_hg")
    left = marked.select(
        group,
        F.col(member).alias("A"),
        *[F.col(c).alias(f"{c}_A") for c in carry],
        F.when(F.col("_hot"), F.pmod(F.xxhash64(member), F.lit(salts))).otherwise(F.lit(0)).alias("_s"),
    )
    right = marked.select(
        F.col(group).alias("_g"),
        F.col(member).alias("B"),
        *[F.col(c).alias(f"{c}_B") for c in carry],
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
        ).alias("_rs"),
    )
    pairs = left.join(right, (left[group] == right["_g"]) & (left["_s"] == right["_rs"])).where(
        F.col("A") < F.col("B")
    )
    return pairs.drop("_g", "_s", "_rs")


def cooccurrence_counts(
    baskets: DataFrame, salts: int = DEFAULT_SALTS, max_hot_baskets: int = DEFAULT_MAX_HOT_KEYS
) -> DataFrame:
    """ITEM_A < ITEM_B with BUYERS, the number of baskets holding both.

    The pairs of each basket come from ``pairs_within_groups`` (oversized
    baskets split across tasks); counting combines map-side before the
    shuffle.
    """
    pairs = pairs_within_groups(baskets, "PERSON_ID", "ITEM_ID", salts=salts, max_hot_groups=max_hot_baskets)
    return pairs.groupBy(F.col("A").alias("ITEM_A"), F.col("B").alias("ITEM_B")).agg(
        F.count(F.lit(1)).alias("BUYERS")
    )


def frequent_pairs(baskets: DataFrame, min_buyers: int) -> DataFrame:
    """ITEM_A < ITEM_B with BUYERS for every pair that at least ``min_buyers`` baskets hold.

    Such a pair is also held by a basket outside the ``min_buyers - 1`` largest
    ones.  Those are therefore set aside: only the pairs of the others are
    listed, and each then adds the large baskets that hold both products.  So
    a buyer of most of the catalogue costs one row per product, not per pair.
    ``baskets`` is read several times.
    """
    aside = min(min_buyers - 1, 62)  # a bit of a long for each
    sizes = baskets.groupBy("PERSON_ID").agg(F.count(F.lit(1)).alias("_k"))
    largest = sizes.orderBy(F.desc("_k"), "PERSON_ID").limit(aside).collect()
    bits = baskets.sparkSession.createDataFrame(
        [(row["PERSON_ID"], 1 << i) for i, row in enumerate(largest)], "PERSON_ID STRING, _bit BIGINT"
    )
    frequent = bounded_broadcast(
        baskets.groupBy("ITEM_ID").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_buyers).select("ITEM_ID")
    )
    marked = baskets.join(frequent, "ITEM_ID", "left_semi").join(F.broadcast(bits), "PERSON_ID", "left")
    marked = as_table(marked, "marked-baskets")
    pairs = cooccurrence_counts(marked.where("_bit IS NULL")).where(F.col("BUYERS") >= min_buyers - aside)
    large = bounded_broadcast(marked.where("_bit IS NOT NULL").groupBy("ITEM_ID").agg(F.bit_or("_bit").alias("_in")))
    for item in ("ITEM_A", "ITEM_B"):
        pairs = pairs.join(large.select(F.col("ITEM_ID").alias(item), F.col("_in").alias(f"_in_{item}")), item, "left")
    both = F.coalesce(F.bit_count(F.col("_in_ITEM_A").bitwiseAND(F.col("_in_ITEM_B"))), F.lit(0))
    pairs = pairs.select("ITEM_A", "ITEM_B", (F.col("BUYERS") + both).alias("BUYERS"))
    return pairs.where(F.col("BUYERS") >= min_buyers)


SMALL_DIFFERENCE = 3
SHARED_MEMBERS = 4


def least_overlap(size: Column, min_jaccard: float) -> Column:
    """How many members a set of ``size`` shares at least with any set at ``min_jaccard``.

    The small allowance keeps rounding from asking for one too many.
    """
    return F.ceil(F.lit(min_jaccard) * size - F.lit(1e-9)).cast("int")


def shared_members(size: Column, min_jaccard: float) -> Column:
    """How many of their rarest members two sets are matched by when the smaller one has ``size``.

    Small sets are matched by several at once, as one common member is in many
    of them.  Large sets differ in too many ways for that; their rarest members
    are rare enough to be matched by one.
    """
    overlap = least_overlap(size, min_jaccard)
    return F.when(size - overlap <= SMALL_DIFFERENCE, F.least(overlap, F.lit(SHARED_MEMBERS))).otherwise(F.lit(1))


def combinations(members: Column, n: Column) -> Column:
    """A hash for every combination of ``n`` of the numbers in the array ``members``, in their order."""
    none = F.array(F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key")))

    def with_next(found: Column, member: Column) -> Column:
        longer = F.transform(
            F.filter(found, lambda c: c["n"] < n),
            lambda c: F.struct((c["n"] + 1).alias("n"), F.xxhash64(c["key"], member).alias("key")),
        )
        return F.concat(found, longer)

    return F.filter(F.aggregate(members, none, with_next), lambda c: c["n"] == n)["key"]


def similar_set_candidates(
    sets: DataFrame, owner: str, member: str, min_jaccard: float
) -> DataFrame:
    """Pairs (A, B), A < B, of owners whose sets may reach ``min_jaccard``, with sizes KA, KB.

    Members are ordered globally by how many sets hold them (rarest first, then
    by value).  Two sets that share at least o members share their n rarest
    common ones among the first |x| - o + n members of each.  So every set lists
    the combinations of n of these, and owners with a combination in common
    whose set sizes are within the ratio ``min_jaccard`` become candidates.  No
    pair with index at least ``min_jaccard`` is missed.  n depends on the smaller
    set (see ``shared_members``), so a set lists combinations for every n that a
    smaller partner may ask for.  Combinations are compared by hash.
    """
    freq = bounded_broadcast(sets.groupBy(member).agg(F.count(F.lit(1)).alias("_f")))
    sized = sets.join(freq, member).withColumn(
        "K", F.count(F.lit(1)).over(Window.partitionBy(owner))
    ).withColumn("_r", F.row_number().over(Window.partitionBy(owner).orderBy("_f", member)))
    overlap = least_overlap(F.col("K"), min_jaccard)
    rarest = (
        sized.where(F.col("_r") <= F.col("K") - overlap + SHARED_MEMBERS)
        .groupBy(owner, "K")
        .agg(F.array_sort(F.collect_list(F.struct("_r", F.xxhash64(member).alias("m")))).alias("_m"))
    )
    smaller = F.sequence(F.greatest(overlap, F.lit(1)), F.col("K").cast("int"))
    asked = F.array_distinct(F.transform(smaller, lambda size: shared_members(size, min_jaccard)))
    first = F.slice("_m.m", F.lit(1), (F.col("K") - overlap + F.col("_n")).cast("int"))
    keys = rarest.withColumn("_n", F.explode(asked)).select(
        owner, "K", F.explode(F.when(F.col("_n") == 1, first).otherwise(combinations(first, F.col("_n")))).alias("_key")
    )
    keys = as_table(keys.distinct(), "rarest-members")
    pairs = pairs_within_groups(keys, "_key", owner, carry=["K"])
    slack = F.lit(1e-9)
    fits = (F.col("K_B") >= F.lit(min_jaccard) * F.col("K_A") - slack) & (
        F.col("K_A") >= F.lit(min_jaccard) * F.col("K_B") - slack
    )
    return pairs.where(fits).select("A", "B", F.col("K_A").alias("KA"), F.col("K_B").alias("KB")).distinct()
