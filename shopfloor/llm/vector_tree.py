"""Nearest vectors by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into the
leaf it reaches.  A query walks the tree best bin first: a priority queue
always opens the branch with the nearest centre, and leaves are visited in
that order.  How many leaves a query visits is calibrated against exact
results for a set of sample queries: the visits are widened until the wanted
recall is reached.  Neighbouring leaves lie on one shelf.  A query is sent once
to each shelf it visits, with the list of its leaves there, so that its copies
do not grow with the number of leaves.  All scores are computed on the original
vectors in double precision.

Vectors of different lengths get one more dimension that makes them equally
long, so that the nearest by distance are those of largest inner product.

Defined cases: null, empty and zero vectors, vectors holding null or
non-finite components and vectors of another dimension than the most frequent
one (the larger at equal counts) take no part, nor do rows without an id.
Rows that share an id count as one, with the greatest of their vectors in
component order.  Ties go to the smaller id.  A query with fewer candidates
than asked for gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.lineage import as_table

SAMPLE_ROWS = 100_000
BRANCHES = 8
LEAF_ROWS = 64
CALIBRATION_QUERIES = 200
WANTED_RECALL = 0.96
BLOCK_ROWS = 20_000
SHELVES = 32
ORDER_CELLS = 4_000_000


class Tree:
    """Centres of a hierarchical k-means tree; leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, branches: int, leaf_rows: int, seed: int = 1):
        self.centres: list[np.ndarray] = []  # of every inner node's children
        self.children: list[list[int]] = []  # an inner node's number, or -1 - leaf
        self.leaves = 0
        self.root = self._grow(sample, branches, leaf_rows, np.random.default_rng(seed))
        self.paths = self._paths()

    def _grow(self, rows: np.ndarray, branches: int, leaf_rows: int, rng: np.random.Generator) -> int:
        centres, owner = k_means(rows, branches, rng) if len(rows) > leaf_rows else (rows[:1], None)
        if len(centres) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        self.children[node] = [
            self._grow(rows[owner == i], branches, leaf_rows, rng) for i in range(len(centres))
        ]
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches by its nearest centres."""
        leaf = np.zeros(len(rows), np.int64)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                leaf[at] = -1 - node
            elif len(at):
                nearest = distances(rows[at], self.centres[node]).argmin(axis=1)
                todo += [(child, at[nearest == i]) for i, child in enumerate(self.children[node])]
        return leaf

    def _paths(self) -> np.ndarray:
        """Per leaf (column) the centres from the root down to it, numbered over all nodes; -1 below the leaf."""
        starts = np.cumsum([0] + [len(c) for c in self.centres]).tolist()
        found, todo = {}, [(self.root, [])]
        while todo:
            node, path = todo.pop()
            if node < 0:
                found[-1 - node] = path
            else:
                todo += [(child, [*path, starts[node] + i]) for i, child in enumerate(self.children[node])]
        paths = np.full((max(map(len, found.values())), self.leaves), -1)
        for leaf, path in found.items():
            paths[: len(path), leaf] = path
        return paths

    def visits(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """All leaves, best bin first, for some queries at a time: a row each.

        A priority queue reaches a leaf once it has opened the farthest centre
        on the way there.  Leaves behind the same farthest centre follow in the
        order of the farthest one below it, and so on.
        """
        step = max(1, ORDER_CELLS // max(1, self.paths.size))
        for start in range(0, len(queries), step):
            some = queries[start : start + step]
            if not self.centres:
                yield np.zeros((len(some), 1), np.int64)
                continue
            near = np.column_stack([distances(some, np.concatenate(self.centres)), np.full(len(some), -np.inf)])
            yield np.lexsort(np.maximum.accumulate([near[:, centres] for centres in self.paths[::-1]]))


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant per row that does not change the order of whole queries."""
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """At most ``k`` centres that own rows, and each row's centre; equal rows share one."""
    centres = np.unique(rows[rng.choice(len(rows), k, replace=False)], axis=0)
    for _ in range(rounds):
        owner = distances(rows, centres).argmin(axis=1)
        used = np.unique(owner)
        centres = np.stack([rows[owner == i].mean(axis=0) for i in used])
    owner = distances(rows, centres).argmin(axis=1)
    used, owner = np.unique(owner, return_inverse=True)
    return centres[used], owner


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more component that makes each as long as the longest."""
    rest = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    return np.column_stack([vectors, rest])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a double matrix."""
    flat = pa.chunked_array([column] if isinstance(column, pa.Array) else column.chunks, column.type)
    values = flat.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def best(
    vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, own_id: int, k: int, rough: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the ``k`` best rows for a query, without its own and those at minus infinity.

    ``rough`` holds the products of all rows with the query, right up to rounding.
    """
    rough = np.where(ids == own_id, -np.inf, rough)
    at = np.flatnonzero(rough > -np.inf)
    if len(at) > k:
        limit = np.partition(rough, len(rough) - k)[-k]
        at = np.flatnonzero(rough >= limit - 1e-9 * max(1.0, abs(limit)))
    scores = (vectors[at] * query).sum(axis=1)
    order = np.lexsort((ids[at], -scores))[:k]
    return at[order], scores[order]


def nearest_vectors(
    table: DataFrame,
    queries: str,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    wanted_recall: float = WANTED_RECALL,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` nearest found for the rows of ``table`` that the SQL condition ``queries`` on ``vec_id`` picks.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.  The tree
    (fitted on all rows up to ``sample_rows``, beyond that on about as many)
    and the number of vectors per leaf are broadcast; up to that bound the tree
    grows with the table and a leaf stays as small as it is.  Shelves with many vectors are split into blocks, each
    of which meets the shelf's queries on its own.
    """
    spark = table.sparkSession
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & sound).withColumn("norm", F.sqrt(squares)).where("norm > 0")
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.max("norm").alias("longest"), F.count(F.lit(1)).alias("n"))
    found = widths.orderBy(F.desc("n"), F.desc("width")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if found is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == found["width"])
    longest = found["longest"]
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(sample_rows) if found["n"] <= 4 * sample_rows else rows.sample(
        sample_rows / found["n"], seed=1
    )
    tree = spark.sparkContext.broadcast(
        _state(Tree(lifted(matrix(sample.select("vector").toArrow().column(0)), longest), BRANCHES, LEAF_ROWS))
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = _tree(tree.value).leaf_of(lifted(matrix(batch.column("vector")), longest))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "vector", "leaf"])

    single = rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    index = as_table(
        single.mapInArrow(place, "vec_id long, vector array<double>, leaf long"), "vectors"
    )
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    asked = index.where(queries)
    visits = _calibrated_visits(index, asked, _tree(tree.value), k, wanted_recall)

    shelves = _shelves(sizes, _tree(tree.value).leaves)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = _tree(tree.value)
        held = np.array([sizes.get(leaf, 0) for leaf in range(walk.leaves)])
        for batch in batches:
            queries = matrix(batch.column("vector")) if batch.num_rows else np.empty((0, 1))
            start = 0
            for turns in walk.visits(np.column_stack([queries, np.zeros(len(queries))])):
                some = batch.select(["vec_id", "vector"]).slice(start, len(turns))
                start += len(turns)
                # Further leaves follow until more than k vectors are seen, one of which may be the query's own.
                enough = np.maximum(visits, (held[turns].cumsum(axis=1) <= k).sum(axis=1) + 1)
                seen = np.zeros(turns.shape, bool)
                np.put_along_axis(seen, turns, np.arange(walk.leaves) < enough[:, None], axis=1)
                seen &= held > 0
                for first, end, blocks in shelves:
                    row, leaf = np.nonzero(seen[:, first:end])
                    at, counts = np.unique(row, return_counts=True)
                    picked = some.take(pa.array(at))
                    ends = np.append(0, counts.cumsum()).astype(np.int32)
                    leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf + first))
                    for block in range(blocks if len(at) else 0):
                        place = [pa.array(np.full(len(at), x, np.int64)) for x in (first, block)]
                        yield pa.RecordBatch.from_arrays(
                            [*picked.columns, leaves, *place], ["query_id", "query", "leaves", "leaf", "block"]
                        )

    def score(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        parts = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if vectors.num_rows and queries.num_rows:
            ids, rows = vectors["vec_id"].to_numpy(), matrix(vectors["vector"])
            own, leaf = np.unique(vectors["own_leaf"].to_numpy(), return_inverse=True)
            step = max(1, ORDER_CELLS // len(ids))
            for start in range(0, queries.num_rows, step):
                some = queries.slice(start, step)
                asking = matrix(some["query"])
                rough = asking @ rows.T
                for query_id, query, leaves, near in zip(some["query_id"].to_pylist(), asking, some["leaves"], rough):
                    visited = np.isin(own, leaves.values.to_numpy())
                    at, scores = best(rows, ids, query, query_id, k, np.where(visited[leaf], near, -np.inf))
                    parts.append((np.full(len(at), query_id), ids[at], scores))
        return pa.table([np.concatenate(x) for x in zip(*parts)], ["query_id", "vec_id", "score"])

    places = spark.createDataFrame(
        [(leaf, first, blocks) for first, end, blocks in shelves for leaf in range(first, end)],
        "own_leaf long, leaf long, blocks long",
    )
    # A shelf that many queries visit meets them in parts, so that no task holds more than about BLOCK_ROWS of either.
    parts = -(-asked.count() // BLOCK_ROWS) or 1
    stored = index.withColumnRenamed("leaf", "own_leaf").join(F.broadcast(places), "own_leaf")
    stored = stored.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    visitors = asked.mapInArrow(
        route, "query_id long, query array<double>, leaves array<long>, leaf long, block long"
    )
    visitors = visitors.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int"))
    scored = (
        stored.groupBy("leaf", "block", "part")
        .cogroup(visitors.groupBy("leaf", "block", "part"))
        .applyInArrow(score, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _shelves(sizes: dict[int, int], leaves: int) -> list[tuple[int, int, int]]:
    """Runs of neighbouring leaves (first, end) that hold about equally many vectors, and their number of blocks."""
    wanted = min(BLOCK_ROWS, -(-sum(sizes.values()) // SHELVES))
    shelves, first, held = [], 0, 0
    for leaf in range(leaves):
        held += sizes.get(leaf, 0)
        if held >= wanted or leaf == leaves - 1:
            shelves.append((first, leaf + 1, -(-held // BLOCK_ROWS)))
            first, held = leaf + 1, 0
    return shelves


def _state(tree: Tree) -> dict:
    return dict(vars(tree))


def _tree(state: dict) -> Tree:
    """The tree rebuilt from plain values, which any worker can read."""
    tree = Tree.__new__(Tree)
    tree.__dict__.update(state)
    return tree


def _calibrated_visits(index: DataFrame, asked: DataFrame, tree: Tree, k: int, wanted_recall: float) -> int:
    """The fewest leaves to visit at which sample queries find the wanted part of their exact results."""
    sample = asked.orderBy(F.xxhash64("vec_id")).limit(CALIBRATION_QUERIES).select("vec_id", "vector").toArrow()
    if not sample.num_rows:
        return 1
    ids, queries = sample["vec_id"].to_pylist(), matrix(sample["vector"])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, own, leaf = matrix(batch["vector"]), batch["vec_id"].to_numpy(), batch["leaf"].to_numpy()
            found = [best(rows, own, query, i, k, rows @ query) for i, query in zip(ids, queries)]
            at = np.concatenate([at for at, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (
                    np.repeat(np.array(ids), [len(at) for at, _ in found]), own[at],
                    np.concatenate([scores for _, scores in found]), leaf[at],
                )],
                ["query_id", "vec_id", "score", "leaf"],
            )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    truth = (
        index.mapInArrow(exact, "query_id long, vec_id long, score double, leaf long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "leaf").collect()
    )
    orders = np.concatenate(list(tree.visits(np.column_stack([queries, np.zeros(len(queries))]))))
    turn = dict(zip(ids, orders.argsort(axis=1) + 1))
    needed = sorted(int(turn[r["query_id"]][r["leaf"]]) for r in truth)
    return needed[min(len(needed) - 1, int(wanted_recall * len(needed)))] if needed else 1
