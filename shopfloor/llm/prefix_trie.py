"""Shared beginnings of conversations: the trie of all their prefixes, built by truncation peeling.

Conversations that start with the same turns share the nodes of those turns.
A node knows how many conversations start with it, what branches off, and how
much text is saved when its turn is stored or computed once.

The trie is peeled from its deepest level up.  On every level the
conversations that end there join the nodes that survived from below; each
node hands its totals to the node without its last turn, where nodes that have
become equal meet.  Nodes are found and summed in the same pass.

Conversations are ordered by their turns first, so that each task peels a
stretch of neighbours.  Only the beginnings of a stretch's first and last
conversation can go on in another stretch: their sums are set aside and peeled
once more at the end, one row per level and stretch.  A first turn or a whole
conversation that a third of all rows share is therefore no hot key.  Ids of
equal conversations are joined in blocks of ``ID_BLOCK`` and hashed as a stream.

Defined cases: a null role or text is empty, a null array has no turns.  A
conversation without turns ends at the root.  A repeated id counts as a
conversation each time; a row without an id counts, but names nothing.  An
empty table has no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.joins import bounded_broadcast
from shopfloor.operators.lineage import as_table

ID_BLOCK = 2**16
STRETCH_TURNS = 250_000
LENGTH_BYTES = 4
TURN_BYTES = 16 + LENGTH_BYTES  # a path holds the hash and the length of every turn
Row = dict[str, object]
NO_IDS = hashlib.sha256().hexdigest()


@dataclass
class Node:
    """Totals of the conversations that start with a node's turns."""

    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends_sha256: str = NO_IDS
    children: list[Row] = field(default_factory=list)

    def join(self, other: Node) -> None:
        """Add what is known of the same node elsewhere."""
        self.conv_id = min((i for i in (self.conv_id, other.conv_id) if i is not None), default=None)
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        if other.ends_sha256 != NO_IDS:
            self.ends_sha256 = other.ends_sha256

    def adopt(self, child: Node, row: Row) -> None:
        """Add the totals of a finished child and keep its ``row`` until this node's id is known."""
        self.join(Node(child.conv_id, child.n_convs, 1, child.n_leaves, child.saved))
        self.children.append(row)

    def row(self, depth: int, **more) -> Row:
        return {
            "depth": depth, "conv_id": self.conv_id, "n_convs": self.n_convs, "n_children": self.n_children,
            "n_leaves": self.n_leaves, "saved_tokens": self.saved, "ends_sha256": self.ends_sha256, **more,
        }


def peel(ended: Iterable[tuple[bytes, Node]], edges: tuple[bytes, ...] = ()) -> Iterator[Row]:
    """Rows of all nodes above the ``ended`` conversations, given by path.

    ``edges`` are paths whose beginnings go on outside of ``ended``.  Such a
    node is returned with its ``path`` and the sums known here, and the nodes
    right below it with its ``parent_key`` instead of their parent's id.
    """
    levels: dict[int, dict[bytes, Node]] = defaultdict(dict)
    for path, node in ended:
        levels[len(path) // TURN_BYTES].setdefault(path, Node()).join(node)
    for depth in range(max(levels, default=-1), -1, -1):
        for path, node in levels.pop(depth, {}).items():
            if any(edge.startswith(path) for edge in edges):
                yield node.row(depth, path=path)
                yield from (child | {"parent_key": key_of(path)} for child in node.children)
                continue
            node.n_leaves = node.n_leaves or 1
            node.saved += (node.n_convs - 1) * int.from_bytes(path[-LENGTH_BYTES:])
            yield from (child | {"parent_conv_id": node.conv_id} for child in node.children)
            if depth:
                levels[depth - 1].setdefault(path[:-TURN_BYTES], Node()).adopt(node, node.row(depth, key=key_of(path)))
            else:
                yield node.row(depth, key=key_of(path))


def key_of(path: bytes) -> bytes:
    return hashlib.md5(path).digest()


COLUMNS = {
    "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "path": pa.binary(),
    "key": pa.binary(), "parent_key": pa.binary(),
}
SCHEMA = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, path binary, key binary, parent_key binary"
)


def _batches(rows: Iterable[Row]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_pylist(part, pa.schema(list(COLUMNS.items())))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, Node]]:
    """Different conversations in order, each with the totals and the hashed ids of its copies."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, copies in groupby(rows, key=lambda row: row["path"]):
        node, digest, comma = Node(), hashlib.sha256(), b""
        for row in copies:
            node.join(Node(row["conv_id"], row["n_convs"]))
            if row["ids"]:
                digest.update(comma + row["ids"].encode())
                comma = b","
        node.ends_sha256 = digest.hexdigest()
        yield path, node


def _peel_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    stretch, size = [], 0
    for path, node in _conversations(batches):
        stretch.append((path, node))
        size += 1 + len(path) // TURN_BYTES
        if size >= STRETCH_TURNS:
            yield from _batches(peel(stretch, (stretch[0][0], path)))
            stretch, size = [], 0
    if stretch:
        yield from _batches(peel(stretch, (stretch[0][0], stretch[-1][0])))


def _peel_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def node(row: Row) -> Node:
        return Node(*(row[name] for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")))

    yield from _batches(peel((row["path"], node(row)) for batch in batches for row in batch.to_pylist()))


def path_of(turns: Column) -> Column:
    """Hash and length of every turn, one after the other, so that shared beginnings sort side by side."""
    def place(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.concat(F.md5(F.concat_ws(":", F.length(role), role, text)), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array()), place), ""))


def prefix_nodes(chats: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node of the trie of all conversations' turns, arrays of (role, text).

    Columns: ``conv_id``, the smallest id that starts with the node's turns;
    ``depth``, how many these are; ``parent_conv_id``, that of the node without
    the last turn; ``n_convs``; ``n_children``; ``n_leaves``, nodes without
    children in its subtree, itself included; ``saved_tokens``, the code points
    of repeated turns in its subtree; ``ends_sha256``, the hash of the ids that
    end here, in order and joined by commas.
    """
    rows = chats.select(F.col(id_col).cast("long").alias("conv_id"), path_of(F.col(turns_col)).alias("path"))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    copies = rows.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.array_join(ids, ",").alias("ids")
    )
    in_order = copies.repartitionByRange("path").sortWithinPartitions("path", "block")
    peeled = as_table(in_order.mapInArrow(_peel_stretches, SCHEMA), "peeled-conversations")
    edges = peeled.where(F.col("path").isNotNull()).repartition(1)
    top = as_table(edges.mapInArrow(_peel_edges, SCHEMA), "shared-beginnings")
    parents = bounded_broadcast(top.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent")))
    below = peeled.where(F.col("path").isNull()).join(parents, "parent_key", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_parent"))
    names = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return top.select(*names).union(below.select(*names))
