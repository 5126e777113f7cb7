"""Mixing sources to target weights with Sainte-Lague apportionment.

The mix is made of blocks of one word.  They are awarded one after another to
the source with the highest quotient target / (2 * awarded + 1), which gives
every source a whole number of words, and every shard of the mix (a run of
consecutive awards) whole quotas close to the same weights.  The last quotient
that still wins a block is found by bisection, so the awards are not made one by
one.  Each source's documents are then laid end to end in a seeded random order;
a quota takes the next words of its source and starts again from the first when
the source is used up.

Defined cases: a null source is a source of its own, last in order.  A null
or empty text has no words and is never taken.  Rows with equal ids keep
their own places.  Without any words nothing is taken.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import word_count
from shopfloor.operators.lineage import as_table

MAX_REPEATS = 3
BROADCAST_SOURCES = 100_000
SHARDS = 64
ORDER_CELLS = 1024


@dataclass
class Share:
    """What one source gives to the mix."""

    source: str | None
    size: int
    target: float
    taken: int
    shard_ends: list[int]  # words taken up to the end of every shard


def capped_targets(sizes: list[int], weights: list[float], max_repeats: float) -> list[float]:
    """Targets in proportion to ``weights`` that add up to all sizes, none above its cap.

    A source stops at ``max_repeats`` times its size; what it leaves is shared
    among the others by weight until none is above its cap.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), [i for i, w in enumerate(weights) if w > 0]
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * unit > max_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in full]
    return targets


def award_blocks(targets: list[float], limits: list[int], blocks: int) -> list[int]:
    """Blocks of every source when ``blocks`` go one by one to the highest quotient target / (2 * awarded + 1).

    Ties go to the earlier source; a source at its limit gets no more.  More
    blocks never take one away from a source.
    """
    votes, most = np.array(targets, float), np.where(np.array(targets) > 0, limits, 0)
    blocks = min(blocks, int(most.sum()))
    if not blocks:
        return [0] * len(targets)

    def won(quotient: float) -> np.ndarray:
        return np.minimum(np.floor((votes / quotient + 1) / 2), most)

    low, high = votes[votes > 0].min() / (2 * most.max() + 2), 2 * votes.max()  # win everything, win nothing
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if won(middle).sum() > blocks else (low, middle)
    # Slightly above the last winning quotient rounding wins nothing; the few blocks left are awarded singly.
    awarded = won(high * (1 + 1e-12)).astype(int).tolist()
    queue = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, awarded)) if n < most[i]]
    heapq.heapify(queue)
    for _ in range(blocks - sum(awarded)):
        _, i = heapq.heappop(queue)
        awarded[i] += 1
        if awarded[i] < most[i]:
            heapq.heappush(queue, (-targets[i] / (2 * awarded[i] + 1), i))
    return awarded


def plan_mix(
    sizes: dict[str | None, int],
    weights: dict[str | None, float],
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
) -> list[Share]:
    """Targets and quotas of every source in ``weights``."""
    names = list(weights)
    counts = [sizes.get(name, 0) for name in names]
    targets = capped_targets(counts, [weights[name] for name in names], max_repeats)
    limits, words = [max_repeats * n for n in counts], round(sum(targets))
    ends = [award_blocks(targets, limits, words * shard // shards) for shard in range(1, shards + 1)]
    return [
        Share(name, counts[i], targets[i], ends[-1][i], [end[i] for end in ends]) for i, name in enumerate(names)
    ]


def ranked_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights dealt in turn to the sources in code-point order, a null source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(ordered)}


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = MAX_REPEATS,
    seed: int = 1,
) -> DataFrame:
    """How many words of every row the mix takes, repeats counted.

    ``weights`` gives each source's weight (by default 5, 2, 1 in turn);
    sources it does not name are left out.  One entry per source is held on
    the driver, as for any table of weights.  Columns: ``doc_id``, ``size``,
    ``source_size``, ``target``, ``taken``, and ``shard``, the first shard of
    the mix that holds words of the row (null when none does).

    A row's place in its source comes from the sums of a fixed number of cells
    and a running sum within its cell, so a source holding most rows is spread
    over all tasks.
    """
    cell = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(ORDER_CELLS))
    rows = as_table(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col).cast("binary")).alias("size"),
            cell.alias("cell"),
        ),
        "mix-sizes",
    )
    sizes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    shares = plan_mix(sizes, weights or ranked_weights(list(sizes)), max_repeats)
    plan = docs.sparkSession.createDataFrame(
        [(s.source, s.size, s.target, s.taken, s.shard_ends) for s in shares],
        "mix_source string, source_size long, target double, source_taken long, shard_ends array<long>",
    )
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
    cells = cells.select(
        F.col("source").alias("cell_source"),
        F.col("cell").alias("cell_no"),
        _before("cell_size", Window.partitionBy("source").orderBy("cell")).alias("cell_start"),
    )
    order = Window.partitionBy("source", "cell").orderBy(F.xxhash64(F.lit(seed), "doc_id", "size"), "doc_id", "size")
    placed = (
        rows.withColumn("in_cell", _before("size", order))
        .join(cells, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("cell") == F.col("cell_no")))
        .withColumn("start", F.col("cell_start") + F.col("in_cell"))
        .join(F.broadcast(plan) if len(shares) <= BROADCAST_SOURCES else plan, F.col("source").eqNullSafe(F.col("mix_source")))
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.try_divide("source_taken", "source_size"))).otherwise(0)
    part = F.col("source_taken") - whole * F.col("source_size")
    in_part = F.greatest(F.lit(0), F.least(F.col("size"), part - F.col("start")))
    taken = (whole * F.col("size") + in_part).cast("long")
    shard = F.size(F.filter("shard_ends", lambda end: end <= F.col("start")))
    return placed.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.when(taken > 0, shard).alias("shard"),
    )


def _before(column: str, window: Window) -> Column:
    """Sum of ``column`` over the earlier rows of ``window``."""
    total = F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return total - F.col(column)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` as the mix takes them: whole rows, repeated or left out, all columns as they were.

    A row appears as often as the words taken of it fill its text, rounded to
    the nearest whole number, so at most one row per source is rounded.
    """
    taken = mix_sources(docs, id_col=id_col, **options).where("taken > 0")
    copies = taken.groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(copies.where("copies > 0"), F.col("row")[id_col].eqNullSafe(F.col("doc_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
