"""Language-model scores of whole documents from an Elias-Fano n-gram trie.

The model interpolates bigrams with unigrams:
``p(w | h) = (c(h, w) + PRIOR * p(w)) / (c(h) + PRIOR)`` with
``p(w) = (c(w) - discount) / N``; what the discount frees goes to all unknown
words together.  Every word is a context of its own, and the end of a text is
the context of the next text's first word.  So each token of a text is a context
once, and its divisor ``c(h) + PRIOR`` is added where the token itself is
counted: no count of a context has to travel.

Everything is counted and scored in shards of bounded size.  A first pass
counts the training words of the whole corpus and keeps the totals and the
counts of frequent words.  A second pass sends every token with its
context to the shard of its word (a frequent word's tokens are spread by
context), where the training tokens become a trie of its n-grams: sorted
words, monotone pointers to their contexts, the contexts relative to
their word, and quantised log-probabilities.  All of it lies Elias-Fano coded in a
memory-mapped file, which the shard's tokens then query by successor search.
Tokens travel as packed arrays, one row per piece of the corpus and shard.

A task holds little of this in memory, however long the texts and however
frequent a word pair: documents are read in pieces of about ``PIECE_TOKENS``,
and the tokens of a shard wait in a file, from which they are counted and
scored in parts of about ``PART_TOKENS``.

Defined cases: a null or empty text consists of its end alone.  Rows with
equal ids are scored one by one.  A null id counts as training data.
Without training data every word is unknown.
"""

from __future__ import annotations

import tempfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


PRIOR = 40.0
CONTEXT_BYTES = 5  # of a context's hash, which tell the contexts of one word apart
CONTEXT_BITS = np.uint64(8 * CONTEXT_BYTES)
FREQUENT_WORDS = 60_000  # words that may be dealt to several shards
SHARD_TOKENS = 2_000_000
PIECE_TOKENS = 1_000_000
PART_TOKENS = 250_000
COUNT_SHARDS = 256
END_OF_TEXT = np.uint64(xxhash.xxh64_intdigest(b" "))
HELD_OUT_FOLD, FOLDS = 2, 7


class EliasFano:
    """A non-decreasing sequence of integers in little more than two bits each beyond their low halves."""

    def __init__(self, values: np.ndarray, universe: int):
        self.n = len(values)
        self.low_bits = min(56, max(0, (universe // max(1, self.n)).bit_length() - 1))
        values = values.astype(np.uint64)
        high = values >> np.uint64(self.low_bits)
        bits = np.zeros(self.n + (universe >> self.low_bits) + 65, np.uint8)
        bits[high.astype(np.int64) + np.arange(self.n)] = 1
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(-(-len(packed) // 8), "<u8")
        words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(words).astype(np.int64)
        places = np.arange(self.low_bits, dtype=np.uint64)
        low = [
            np.packbits((values[i : i + 8192, None] >> places & np.uint64(1)).astype(np.uint8), bitorder="little")
            for i in range(0, self.n, 8192)
        ]
        self.arrays = {
            "upper": words,
            "ones": np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32),
            "lower": np.concatenate([*low, np.zeros(8, np.uint8)]),
        }

    def _select(self, k: np.ndarray, zeros: bool) -> np.ndarray:
        """Position of the ``k``-th one (or zero) of the upper bits."""
        before, words = self.arrays["ones"].astype(np.int64), self.arrays["upper"]
        if zeros:
            before = 64 * np.arange(len(before)) - before
        at = np.searchsorted(before, k, "right") - 1
        word, left = words[at] ^ np.uint64(2**64 - 1 if zeros else 0), k - before[at]
        position = np.zeros(len(k), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = word >> position.astype(np.uint64) & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            position += np.where(left >= count, width, 0)
            left -= np.where(left >= count, count, 0)
        return 64 * at + position

    def _low(self, at: np.ndarray) -> np.ndarray:
        lower = self.arrays["lower"]
        bit = at * self.low_bits
        windows = np.ndarray((len(lower) - 7,), "<u8", buffer=lower, strides=(1,))
        return windows[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = (self._select(at, zeros=False) - at).astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(at)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first element not below each of ``values`` (``n`` past the last)."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), zeros=True) - high + 1, 0)
        end = self._select(high, zeros=True) - high
        while (open_ := np.flatnonzero(first < end)).size:
            middle = (first[open_] + end[open_]) >> 1
            below = self._low(middle) < low[open_]
            first[open_] = np.where(below, middle + 1, first[open_])
            end[open_] = np.where(below, end[open_], middle)
        return first

    def map_to(self, file) -> None:
        """Keep the coded sequence in ``file`` and read it through a memory map."""
        self.arrays = {name: mapped(array, file) for name, array in self.arrays.items()}


def mapped(array: np.ndarray, file) -> np.ndarray:
    if not array.size:
        return array
    file.seek(0, 2)
    start = file.tell()
    file.write(array.tobytes())
    file.flush()
    return np.memmap(file, array.dtype, "r", start, array.shape)


class Quantised:
    """Log-probabilities as 16-bit steps between the smallest and the largest."""

    def __init__(self, values: np.ndarray, file):
        self.least = values.min(initial=0.0)
        self.step = max(values.max(initial=0.0) - self.least, 1e-9) / 65_535
        self.codes = mapped(np.rint((values - self.least) / self.step).astype(np.uint16), file)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.least + self.step * self.codes[at]


class Part(NamedTuple):
    """Some rows of a shard: their words with the number of tokens of each, then what belongs to every token."""

    rows: pa.RecordBatch
    words: np.ndarray
    word_at: np.ndarray
    contexts: np.ndarray
    row_at: np.ndarray
    documents: np.ndarray
    learn: np.ndarray


def read_parts(path: str) -> Iterator[Part]:
    """The rows of a shard from the file in which they wait."""
    with pa.memory_map(path) as file:
        for batch in pa.ipc.open_stream(file):
            tokens = pc.binary_length(batch["documents"]).to_numpy() // 4
            cuts = np.flatnonzero(np.diff(np.cumsum(tokens, dtype=np.int64) // PART_TOKENS)) + 1
            for start, end in pairwise([0, *cuts.tolist(), len(tokens)]):
                rows = batch.slice(start, end - start)
                words, runs, contexts, documents = (
                    b"".join(rows[name].to_pylist()) for name in ("words", "runs", "contexts", "documents")
                )
                words, runs, documents = np.frombuffer(words, np.uint64), np.frombuffer(runs, np.uint32), np.frombuffer(documents, np.uint32)
                row_at = np.repeat(np.arange(end - start), tokens[start:end])
                yield Part(
                    rows, words, np.repeat(np.arange(len(words)), runs), unpack_contexts(contexts),
                    row_at, documents, documents < rows["trained"].to_numpy()[row_at],
                )


def summed(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of all ``parts`` in order, with the sums of their counts.

    Parts are added up on the way, so a key that many of them share takes no more memory than others.
    """
    keys, counts, waiting, size = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0

    def add_waiting() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([keys, *(part[0] for part in waiting)])
        order = np.argsort(every)
        every = every[order]
        first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
        return every[first], np.add.reduceat(np.concatenate([counts, *(part[1] for part in waiting)])[order], first)

    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > SHARD_TOKENS:
            keys, counts = add_waiting()
            waiting, size = [], 0
    return add_waiting() if waiting else (keys, counts)


class Trie:
    """The n-grams of a shard: words, each with the contexts it was seen in."""

    def __init__(self, path: str, corpus: dict, file):
        keys, own = summed(self._words(part) for part in read_parts(path))
        counts = word_counts(keys, own, corpus)
        chance = (counts - corpus["discount"]) / max(1, corpus["tokens"])
        pairs, pair_counts = summed(self._pairs(part, keys) for part in read_parts(path))
        owner = (pairs >> CONTEXT_BITS).astype(np.int64)
        self.bigrams = Quantised(np.log10(pair_counts + PRIOR * chance[owner]), file)
        self.unigrams = Quantised(np.log10(chance), file)
        self.counts = mapped(counts, file)
        self.words = EliasFano(keys, 1 << 64)
        self.pointers = EliasFano(np.searchsorted(owner, np.arange(len(keys) + 1)), len(pairs) + 1)
        self.contexts = EliasFano(pairs, (len(keys) + 1) << 8 * CONTEXT_BYTES)
        for level in (self.words, self.pointers, self.contexts):
            level.map_to(file)

    @staticmethod
    def _words(part: Part) -> tuple[np.ndarray, np.ndarray]:
        learnt = np.bincount(part.word_at[part.learn], minlength=len(part.words))
        return part.words[learnt > 0], learnt[learnt > 0]

    @staticmethod
    def _pairs(part: Part, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(keys, part.words).astype(np.uint64) << CONTEXT_BITS
        return np.unique((at[part.word_at] | part.contexts)[part.learn], return_counts=True)

    def look_up(self, part: Part, corpus: dict) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token's word in the training data and what the token adds to the score of its text.

        That is the log10 of the word's smoothed count after its context, less
        that of the divisor for the word as the context of the next one.
        """
        keys, asked = part.words, part.word_at
        at = self.words.successor(keys)
        known = at < self.words.n
        known[known] = self.words[at[known]] == keys[known]
        counts, unigram = np.zeros(len(keys), np.int64), np.full(len(keys), corpus["unknown"])
        counts[known], unigram[known] = self.counts[at[known]], self.unigrams[at[known]]
        score = (unigram + np.log10(PRIOR))[asked]
        old = np.flatnonzero(known[asked])
        word_at = at[asked[old]]
        wanted = (word_at.astype(np.uint64) << CONTEXT_BITS) | part.contexts[old]
        pair = self.contexts.successor(wanted)
        inside = np.flatnonzero(pair < self.pointers[word_at + 1].astype(np.int64))
        inside = inside[self.contexts[pair[inside]] == wanted[inside]]
        score[old[inside]] = self.bigrams[pair[inside]]
        return counts[asked], score - np.log10(counts + PRIOR)[asked]


def word_counts(keys: np.ndarray, own: np.ndarray, corpus: dict) -> np.ndarray:
    """Counts in the whole corpus: frequent words are spread over shards, others lie in one."""
    frequent = corpus["frequent"]
    at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
    return np.where(frequent[at] == keys, corpus["frequent_counts"][at], own)


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % FOLDS == HELD_OUT_FOLD


def hashed(text: bytes | None) -> np.ndarray:
    """Hashes of the words of ``text`` and its end."""
    words = (text or b"").lower().split()
    return np.append(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), END_OF_TEXT)


def documents_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, pa.BinaryScalar]]:
    for batch in batches:
        yield from zip(batch["doc_id"].to_pylist(), batch["text"])


def in_pieces(documents: Iterable[tuple[int | None, pa.BinaryScalar]], tokens: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and hashed words of whole documents, until they have ``tokens`` words together."""
    ids, texts, size = [], [], 0
    for doc_id, text in documents:
        ids.append(doc_id)
        texts.append(hashed(text.as_py()))
        size += len(texts[-1])
        if size >= tokens:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def pack(array: np.ndarray, kind: type) -> bytes:
    return array.astype(kind).tobytes()


def pack_rows(array: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``array`` as binary rows, each of which goes on to the next of ``ends``."""
    offsets = np.concatenate([[0], ends]) * (array.nbytes // max(1, len(array)))
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(array))]
    return pa.Array.from_buffers(pa.binary(), len(ends), buffers)


def context_bytes(contexts: np.ndarray) -> np.ndarray:
    return contexts.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CONTEXT_BYTES]


def unpack_contexts(packed: bytes) -> np.ndarray:
    whole = np.zeros((len(packed) // CONTEXT_BYTES, 8), np.uint8)
    whole[:, :CONTEXT_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, CONTEXT_BYTES)
    return whole.view("<u8").ravel()


def keep_rows(batches: Iterator[pa.RecordBatch], file) -> None:
    """Write ``batches``, of which there is at least one, to ``file``."""
    batch = next(batches)
    with pa.ipc.new_stream(file, batch.schema) as stream:
        stream.write_batch(batch)
        for batch in batches:
            stream.write_batch(batch)
    file.flush()


def count_corpus(docs: DataFrame) -> dict:
    """Totals of the training data and its frequent words with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learnt = (row for row in documents_of(batches) if not is_held_out(row[0]))
        for _, texts in in_pieces(learnt, 4 * PIECE_TOKENS):
            words, counts = np.unique(np.concatenate(texts), return_counts=True)
            shard = (words % np.uint64(COUNT_SHARDS)).astype(np.int64)
            rows = [(s, pack(words[shard == s], np.uint64), pack(counts[shard == s], np.uint32)) for s in np.unique(shard)]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("shard", "words", "counts"), (int(row[0]), *row[1:]))) for row in rows],
                pa.schema([("shard", pa.int64()), ("words", pa.binary()), ("counts", pa.binary())]),
            )

    def total(rows: pa.Table) -> pa.Table:
        words = np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint64)
        keys, at = np.unique(words, return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint32)).astype(np.int64)
        top = np.sort(np.argsort(-counts, kind="stable")[: FREQUENT_WORDS // COUNT_SHARDS])
        return pa.table({
            "tokens": [int(counts.sum())], "distinct": [len(keys)],
            "once": [int((counts == 1).sum())], "twice": [int((counts == 2).sum())],
            "top": [pack(keys[top], np.uint64)], "top_counts": [pack(counts[top], np.int64)],
        })

    shards = (
        docs.mapInArrow(count, "shard long, words binary, counts binary").groupBy("shard")
        .applyInArrow(total, "tokens long, distinct long, once long, twice long, top binary, top_counts binary")
        .collect()
    )
    frequent = np.frombuffer(b"".join(r["top"] for r in shards) or pack(END_OF_TEXT[None], np.uint64), np.uint64)
    counts = np.frombuffer(b"".join(r["top_counts"] for r in shards) or bytes(8), np.int64)
    order = np.argsort(frequent)
    tokens, distinct, once, twice = (sum(r[c] for r in shards) for c in ("tokens", "distinct", "once", "twice"))
    return corpus_model(frequent[order], counts[order], tokens, distinct, once, twice)


def corpus_model(frequent: np.ndarray, counts: np.ndarray, tokens: int, distinct: int, once: int, twice: int) -> dict:
    """What every shard needs to know of the whole corpus; its size is fixed."""
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    return {
        "frequent": frequent, "frequent_counts": counts, "discount": discount,
        "tokens": tokens, "distinct": distinct,
        "unknown": np.log10(discount * distinct / tokens) if tokens else 0.0,
    }


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row of ``docs`` by a model of the rows that are not held out.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` (add-one unigrams), ``score`` (the
    trie's log10 probability of the text) and ``perplexity``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    model = count_corpus(rows)
    corpus = docs.sparkSession.sparkContext.broadcast(model)
    shards = 1 + model["tokens"] // SHARD_TOKENS
    spread = model["tokens"] // (8 * shards)  # words above it are dealt to shards by context

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = corpus.value["frequent"], corpus.value["frequent_counts"]
        partition = TaskContext.get().partitionId()
        for n, (ids, texts) in enumerate(in_pieces(documents_of(batches), PIECE_TOKENS)):
            order = sorted(range(len(ids)), key=lambda i: is_held_out(ids[i]))
            lengths, words = np.array([len(texts[i]) for i in order]), np.concatenate([texts[i] for i in order])
            at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
            context = np.roll(words, 1) & ((np.uint64(1) << CONTEXT_BITS) - np.uint64(1))
            hot = (frequent[at] == words) & (counts[at] > spread)
            shard = ((words >> np.uint64(8)) + np.where(hot, context, np.uint64(0))) % np.uint64(shards)
            by_shard = np.lexsort((words, shard))
            words, shard = words[by_shard], shard[by_shard]
            document = np.repeat(np.arange(len(ids), dtype=np.uint32), lengths)[by_shard]
            present, starts = np.unique(shard, return_index=True)
            ends = np.append(starts[1:], len(words))
            first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (shard[1:] != shard[:-1])))
            word_ends = np.searchsorted(first, ends)
            home = (partition + n) % len(present)  # the row that takes the ids along
            yield pa.RecordBatch.from_arrays([
                pa.array(present.astype(np.int64)),
                pa.array(np.full(len(present), (partition << 32) + n)),
                pa.array(np.full(len(present), sum(not is_held_out(i) for i in ids))),
                pack_rows(words[first], word_ends),
                pack_rows(np.diff(first, append=len(words)).astype(np.uint32), word_ends),
                pack_rows(context_bytes(context[by_shard]), ends),
                pack_rows(document, ends),
                pa.array([[ids[i] for i in order] if i == home else None for i in range(len(present))], pa.list_(pa.int64())),
                pa.array([lengths if i == home else None for i in range(len(present))], pa.list_(pa.int64())),
            ], schema=SENT)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.NamedTemporaryFile() as waiting, tempfile.TemporaryFile() as file:
            keep_rows(batches, waiting)
            trie = Trie(waiting.name, corpus.value, file)
            for part in read_parts(waiting.name):
                counts, scores = trie.look_up(part, corpus.value)
                texts, at = np.unique(part.row_at.astype(np.uint64) << np.uint64(32) | part.documents, return_inverse=True)
                ends = np.searchsorted(texts >> np.uint64(32), np.arange(part.rows.num_rows), "right")
                known, base, score = (np.bincount(at, weights, len(texts)) for weights in (counts > 0, np.log10(counts + 1), scores))
                sums = (texts.astype(np.uint32), known.astype(np.uint32), base, score)
                names = ["batch", "trained", "ids", "lengths"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.rows[name] for name in names), *(pack_rows(column, ends) for column in sums)],
                    [*names, "documents", "known", "base", "score"],
                )

    def add_up(rows: pa.Table) -> pa.Table:
        home = next(row for row in rows.select(["ids", "lengths", "trained"]).to_pylist() if row["ids"] is not None)
        n_tokens = np.array(home["lengths"])
        sums = np.zeros((3, len(n_tokens)))
        for row in rows.select(["documents", "known", "base", "score"]).to_pylist():
            at = np.frombuffer(row["documents"], np.uint32)
            for i, (name, kind) in enumerate((("known", np.uint32), ("base", np.float64), ("score", np.float64))):
                sums[i, at] += np.frombuffer(row[name], kind)
        tokens = corpus.value["tokens"]
        return pa.table({
            "doc_id": pa.array(home["ids"], pa.int64()),
            "held_out": np.arange(len(n_tokens)) >= home["trained"],
            "n_tokens": n_tokens, "n_known": sums[0].astype(np.int64),
            "train_tokens": np.full(len(n_tokens), tokens),
            "base_score": sums[1] - n_tokens * np.log10(tokens + corpus.value["distinct"] + 1),
            "score": sums[2], "perplexity": 10 ** (-sums[2] / n_tokens),
        })

    sent = rows.mapInArrow(
        send, "shard long, batch long, trained long, words binary, runs binary, contexts binary,"
        " documents binary, ids array<long>, lengths array<long>",
    )
    scored = sent.groupBy("shard").applyInArrow(
        score, "batch long, trained long, ids array<long>, lengths array<long>,"
        " documents binary, known binary, base binary, score binary",
    )
    return scored.groupBy("batch").applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,"
        " base_score double, score double, perplexity double",
    )


SENT = pa.schema([
    ("shard", pa.int64()), ("batch", pa.int64()), ("trained", pa.int64()), ("words", pa.binary()),
    ("runs", pa.binary()), ("contexts", pa.binary()), ("documents", pa.binary()),
    ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
])
