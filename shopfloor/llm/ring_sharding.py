"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a row belongs to the first point
clockwise from the hash of its id.  No shard takes more rows than its share:
rows that find it full go on clockwise to the next shard with room.  Shares
add up to the number of rows and differ by at most one, so the shards end
equally full, while most rows stay where the plain ring puts them and only a
small part moves when the number of shards changes.

The ring is divided into a fixed number of cells.  Only the row count of each
cell reaches the driver, which decides how many rows of a cell go to which
shard; every row then finds its shard by its rank within its cell.

Defined cases: a null text has no bytes.  Rows with equal or null ids share a
cell and are told apart by their content; fully equal rows are
interchangeable.  An empty table gives an empty result.
"""

from __future__ import annotations

import bisect

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RING_BITS = 16
VIRTUAL_NODES = 256


def ring_nodes(shards: int, virtual_nodes: int, ring_bits: int) -> list[tuple[int, int]]:
    """The (cell, shard) points of the ring in clockwise order."""
    return sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}") >> (64 - ring_bits), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def fill_shards(
    cell_rows: dict[int, int], shards: int, virtual_nodes: int, ring_bits: int
) -> list[tuple[int, int, int, int, int]]:
    """Which rows of every cell go where: (cell, first rank, end rank, shard, first slot).

    First every cell's rows ask their own shard, in ring order; then what
    found no room walks on clockwise.
    """
    nodes = ring_nodes(shards, virtual_nodes, ring_bits)
    cells = [cell for cell, _ in nodes]
    share, rest = divmod(sum(cell_rows.values()), shards)
    room = [share + (shard < rest) for shard in range(shards)]
    used = [0] * shards
    placed, waiting = [], []

    def place(cell: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - used[shard])
        if taken:
            placed.append((cell, first, first + taken, shard, used[shard]))
            used[shard] += taken
        return first + taken

    for cell, rows in sorted(cell_rows.items()):
        home = bisect.bisect_left(cells, cell) % len(nodes)
        first = place(cell, 0, rows, nodes[home][1])
        if first < rows:
            waiting.append((cell, first, rows, home))
    onward = list(range(1, len(nodes))) + [0]  # the next point that may have room, shortened as shards fill
    for cell, first, rows, node in waiting:
        while first < rows:
            path = []
            while used[nodes[node][1]] == room[nodes[node][1]]:
                path.append(node)
                node = onward[node]
            for passed in path:
                onward[passed] = node
            first = place(cell, first, rows, nodes[node][1])
    return placed


def assign_shards(
    docs: DataFrame,
    shards: int = 40,
    id_col: str = "doc_id",
    text_col: str = "text",
    virtual_nodes: int = VIRTUAL_NODES,
    ring_bits: int = RING_BITS,
) -> DataFrame:
    """Shard and slot of every row of ``docs``; each shard's slots run from 0 without gaps.

    Columns: ``doc_id``, ``n_bytes`` and ``text_crc32`` of the UTF-8 text,
    ``shard``, ``slot``.  The plan of at most ``2 ** ring_bits`` cells plus one
    entry per overflow is broadcast; its size does not depend on the rows.
    """
    position = F.xxhash64(F.col(id_col))
    cell = F.shiftrightunsigned(position, 64 - ring_bits)
    counts = docs.groupBy(cell.alias("cell")).count().collect()
    placed = fill_shards({r["cell"]: r["count"] for r in counts}, shards, virtual_nodes, ring_bits)
    plan = docs.sparkSession.createDataFrame(
        placed, "plan_cell long, first_rank long, end_rank long, shard int, first_slot long"
    )
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(body).cast("long").alias("n_bytes"),
        F.crc32(body).alias("text_crc32"),
        position.alias("position"),
        cell.alias("cell"),
    )
    in_cell = Window.partitionBy("cell").orderBy("position", "doc_id", "text_crc32", "n_bytes")
    ranked = rows.withColumn("rank", F.row_number().over(in_cell) - 1)
    return ranked.join(
        F.broadcast(plan),
        (F.col("cell") == F.col("plan_cell"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("end_rank")),
    ).select(
        "doc_id",
        "n_bytes",
        "text_crc32",
        "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
    )
