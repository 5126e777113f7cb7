"""Near-duplicates by SimHash, linked through covering locality-sensitive hashing.

A document's fingerprint has a bit set when more than half of its word
shingles' hashes have it set.  Documents whose fingerprints differ in few
bits are near copies, directly or through others.

Pairs are found with structured bit masks.  Every bit position is dealt a
non-zero vector of ``radius + 1`` bits; mask ``v`` keeps the positions whose
vector has an odd product with ``v``.  Any ``radius`` vectors leave some ``v``
orthogonal to them all, so two fingerprints within the radius agree under at
least one of the ``2 ** (radius + 1) - 1`` masks: no pair is missed.

Equal fingerprints are merged before they are hashed into the tables.  A
bucket that is still large is split by a second set of masks, which covers
its pairs in the same way and leaves so few free bits that a bucket of
different fingerprints stays small.  Inside a bucket a search over the
unlinked fingerprints returns just enough links to connect them.

Defined cases: a null text counts as empty; a document without words has
fingerprint zero and is linked like any other.  Rows without an id get no
component.  Rows with the same id and text are one document.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.components import connected_components
from shopfloor.operators.lineage import as_table

SHINGLE_WORDS = 4
RADIUS = 4
HASH_SEED = 42
LARGE_BUCKET = 4096


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text: A-Z lower-cased, words split at space and ASCII controls 9-13."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends.tolist())], "<u8")
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            column = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), column], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int) -> list[int]:
    """Masks (as signed 64-bit integers) under one of which any two numbers within ``radius`` agree."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(64)]
    random.Random(seed).shuffle(vectors)
    masks = [
        sum((vector & v).bit_count() % 2 << i for i, vector in enumerate(vectors))
        for v in range(1, 2 ** (radius + 1))
    ]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _tables(masks: list[int]) -> Column:
    """One (table, key) per mask."""
    return F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
        for i, mask in enumerate(masks)
    ]))


def near_links(prints: DataFrame, radius: int = RADIUS, large_bucket: int = LARGE_BUCKET) -> DataFrame:
    """Links that connect all different ``fingerprint``s of ``prints`` within ``radius`` bits.

    ``prints`` has one row per fingerprint with a ``doc_id`` to name it by;
    the result holds pairs of these ids as ``left`` and ``right``.
    """

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            values = members.flatten()
            prints = values.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
            ids = values.field("doc_id").to_numpy(zero_copy_only=False)
            ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            left, right = [ids[:0]], [ids[:0]]
            for start, end in zip([0, *ends], ends):
                for a, b in spanning_links(prints[start:end], radius):
                    left.append(np.full(len(b), ids[start + a]))
                    right.append(ids[start + b])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["left", "right"]
            )

    rows = prints.select("doc_id", "fingerprint", _tables(covering_masks(radius, seed=1)).alias("at"))
    rows = rows.select("doc_id", "fingerprint", "at.table", "at.key")
    sizes = rows.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # A row per table and fingerprint: many times the size that the stored prints suggest, so never broadcast.
    shared = rows.join(sizes.hint("merge"), ["table", "key"])
    whole = F.struct(F.lit(-1).alias("table"), F.lit(0).cast("long").alias("key"))
    small = shared.where(F.col("size") <= large_bucket).withColumn("within", whole)
    large = shared.where(F.col("size") > large_bucket).withColumn(
        "within", _tables(covering_masks(radius, seed=2))
    )
    buckets = small.unionByName(large).groupBy("table", "key", "within").agg(
        F.collect_list(F.struct("doc_id", "fingerprint")).alias("members")
    )
    return buckets.where(F.size("members") > 1).select("members").mapInArrow(connect, "left long, right long")


def spanning_links(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (one, others) that connect all of ``prints`` within ``radius``, each linked once."""
    left = np.arange(len(prints))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(prints[left] ^ prints[one]) <= radius
            if near.any():
                yield one, left[near]
                reached.extend(left[near])
                left = left[~near]


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    A component is named by its smallest id.
    """
    prints = as_table(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    named = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    links = near_links(named.where(F.col("doc_id").isNotNull()), radius)
    linked = connected_components(links, "left", "right")
    groups = named.join(linked.hint("merge"), F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return prints.join(groups.hint("merge"), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents whose component has a smaller id; all columns as they were."""
    found = near_duplicates(docs, id_col, **options)
    extra = found.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, docs[id_col] == extra["_extra"], "left_anti")
