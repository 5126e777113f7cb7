"""Packing token documents into training sequences of several lengths.

Every document is tokenised, closed with an end id and routed to the smallest
context size that holds it; longer ones are cut into full windows of the
largest size first.  Windows are packed from the largest size down: a window
opens with the longest document of its tier, its gap is filled with the
longest shorter documents that fit, and the last gap by cutting one.  So
almost every window is exactly full.  Finished windows are dealt to step groups, largest
first and always to the lightest group, so that training steps are equally
heavy.

Each task packs its own documents, a bounded number of tokens at a time, and
carries what is left over to the next round; only a task's very last window
can stay short.  The result depends on the order of the input files alone.

Defined cases: a null or empty text is a document of one end id.  Repeated
ids are packed as documents of their own.  An empty table gives an empty
result.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

TIERS = (2048, 1024, 512, 256)
END_ID = 1
POOL_TOKENS = 8_000_000
STEP_TOKENS = 65_536
KNOWN_CHARS = 10_000_000
ENCODED_CHARS = 6_000_000

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, context_size int, step_group long"
)


class PieceEncoder:
    """Ids of whole texts, with each different word encoded once.

    For tokenizers that prepare texts as ``NORMALIZER`` and ``SPLITTING`` say.
    Only words that are not known yet are split into pieces, and their new
    pieces go through the tokenizer's model together, which costs a fraction of
    encoding every text in full and gives the same ids.  Texts with characters
    newer than Python's Unicode tables, and all texts of other tokenizers, go
    through the whole tokenizer.  ``tokenizer_json`` is the content of its file.
    """

    NORMALIZER = {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"},
    ]}
    SPLITTING = {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ]}

    PATTERN = regex.compile(r"\p{L}+|'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
    ASCII_PATTERN = re.compile(r"[a-z]+|'s|'t|'re|'ve|'m|'ll|'d|[0-9]|[^ \t-\ra-z0-9]+")

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        self.model = Tokenizer.from_str(tokenizer_json)
        rules = json.loads(tokenizer_json)
        self.by_word = (rules["normalizer"], rules["pre_tokenizer"]) == (self.NORMALIZER, self.SPLITTING)
        # Texts with these go through the whole tokenizer: its special tokens, and the
        # controls that are white space for Arrow but not for the tokenizer.
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.special += ["\x1c", "\x1d", "\x1e", "\x1f"]
        self.model.normalizer = normalizers.Sequence([])
        self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}  # ids of words and pieces
        self.known_chars = 0
        self.new_words: set[str] = set()  # those with characters newer than Python's tables

    @functools.cached_property
    def full(self) -> Tokenizer:
        return Tokenizer.from_str(self.json)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if not self.by_word:
            return [self._encode_in_full(text) for text in texts]
        if self.known_chars > KNOWN_CHARS:
            self.known.clear()
            self.known_chars = 0
        normal = [unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() for text in texts]
        words = pc.utf8_split_whitespace(pa.array(normal, pa.large_string()))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn_words(set(distinct).difference(self.known))
        found = [self.known[word] for word in distinct]
        vocabulary = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[word])])
        shift = (np.cumsum(lengths) - lengths)[word] - ends[:-1]
        joined = vocabulary[np.arange(ends[-1]) + np.repeat(shift, lengths[word])]
        cuts = ends[words.offsets.to_numpy()].tolist()
        ids = [joined[start:end] for start, end in itertools.pairwise(cuts)]
        new = not self.new_words.isdisjoint(distinct)
        for i, text in enumerate(texts):
            if any(mark in text for mark in self.special) or new and has_new_character(text):
                ids[i] = self._encode_in_full(text)
        return ids

    def _encode_in_full(self, text: str) -> np.ndarray:
        return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")

    def _pieces(self, text: str) -> list[str]:
        return (self.ASCII_PATTERN if text.isascii() else self.PATTERN).findall(text)

    def _learn_words(self, words: set[str]) -> None:
        self.new_words.update(filter(has_new_character, words))
        split = {word: self._pieces(word) for word in words}
        self._learn(list(set().union(*split.values()).difference(self.known)))
        for word, pieces in split.items():
            if len(pieces) != 1:
                self.known[word] = b"".join(map(self.known.__getitem__, pieces))
        self.known_chars += sum(map(len, words))

    def _learn(self, pieces: list[str]) -> None:
        line = self.letters[np.frombuffer(" ".join(pieces).encode(), np.uint8)].tobytes().decode("utf-32-le")
        encoded = self.model.encode(line, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        cuts = 4 * np.searchsorted(encoded.word_ids or [0], np.arange(len(pieces) + 1))
        self.known.update(zip(pieces, (ids[a:b] for a, b in itertools.pairwise(cuts.tolist()))))


def has_new_character(text: str) -> bool:
    """Whether ``text`` holds a character that Python's Unicode tables do not know."""
    return not text.isprintable() and any(unicodedata.category(c) == "Cn" for c in text)


def _byte_letters() -> np.ndarray:
    """Code points of the printable letters that byte-level vocabularies write for bytes; the space stays."""
    letters = np.arange(256, dtype="<u4")
    hidden = [byte for byte in range(256) if byte < 33 or 126 < byte < 161 or byte == 173]
    letters[hidden] = np.arange(256, 256 + len(hidden))
    letters[32] = 32
    return letters


class Pool:
    """Pieces of documents by length; hands out the longest one that fits."""

    def __init__(self):
        self.pieces: dict[int, list] = defaultdict(list)
        self.lengths = 0  # bit n is set while a piece of length n waits
        self.tokens = 0

    def add(self, doc: int, start: int, end: int) -> None:
        length = end - start
        self.pieces[length].append((doc, start, end))
        self.lengths |= 1 << length
        self.tokens += length

    def take(self, most: int) -> tuple[int, int, int]:
        """The longest piece of at most ``most`` ids, else the start of the shortest one."""
        fitting = self.lengths & ((1 << (most + 1)) - 1)
        if fitting:
            return self._pop(fitting.bit_length() - 1)
        doc, start, end = self._pop((self.lengths & -self.lengths).bit_length() - 1)
        self.add(doc, start + most, end)
        return doc, start, start + most

    def _pop(self, length: int) -> tuple[int, int, int]:
        piece = self.pieces[length].pop()
        if not self.pieces[length]:
            self.lengths ^= 1 << length
        self.tokens -= length
        return piece


def fill_windows(pool: Pool, tiers: tuple[int, ...]) -> list[tuple[int, list]]:
    """Exactly full windows from ``pool``: (context size, pieces).

    A tier goes on while a document is too long for the next one, the last
    while it can be filled.  Fewer ids than the smallest size stay behind.
    """
    windows = []
    for tier, shorter in zip(tiers, [*tiers[1:], 0]):
        while pool.tokens >= tier and pool.lengths >> (shorter + 1):
            window, gap = [], tier
            while gap:
                window.append(pool.take(gap))
                gap -= window[-1][2] - window[-1][1]
            windows.append((tier, window))
    return windows


def balanced_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A step group for every window, so that groups hold nearly equally many ids."""
    loads = [(0, group) for group in range(max(1, round(sum(sizes) / step_tokens)))]
    groups = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        load, groups[i] = loads[0]
        heapq.heapreplace(loads, (load + sizes[i], groups[i]))
    return groups


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: tuple[int, ...] = TIERS,
    end_id: int = END_ID,
    pool_tokens: int = POOL_TOKENS,
    step_tokens: int = STEP_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Where every piece of every document lies in the packed sequences.

    ``tokenizer_file`` is a JSON file of the tokenizers library on the driver
    (default: word_bpe_49k.json in the folder TOKENIZER_DIR); its content is
    broadcast.  ``tiers`` are the context sizes, largest first.  One row per
    piece: ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset``, ``context_size`` and
    ``step_group``; ``with_ids`` adds the ids themselves as ``ids``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in shared.value:  # a Python worker keeps it, and the pieces it knows, for its later tasks
            shared.value["encoder"] = PieceEncoder(shared.value["tokenizer"])
        encoder = shared.value["encoder"]
        task = TaskContext.get().partitionId() << 32
        pool, held, n_windows, n_groups = Pool(), {}, 0, 0

        def emit(windows: list) -> pa.RecordBatch:
            nonlocal n_windows, n_groups
            groups = balanced_groups([size for size, _ in windows], step_tokens)
            rows = []
            for (size, window), group in zip(windows, groups):
                offset = 0
                for doc, start, end in window:
                    doc_id, ids = held[doc]
                    piece = ids[start:end]
                    row = (doc_id, start, end - start, zlib.crc32(piece.tobytes()), len(ids),
                           task + n_windows, offset, size, task + n_groups + group)
                    rows.append((*row, piece) if with_ids else row)
                    offset += end - start
                n_windows += 1
            n_groups += max(groups, default=-1) + 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names
            )

        n_docs = 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            group = np.cumsum([len(text or "") for text in texts]) // ENCODED_CHARS
            cuts = sorted({0, len(texts), *(np.flatnonzero(np.diff(group)) + 1).tolist()})
            for first, last in itertools.pairwise(cuts):
                part = encoder.encode([text or "" for text in texts[first:last]])
                for doc_id, ids in zip(batch.column(0)[first:last].to_pylist(), part):
                    held[n_docs] = (doc_id, np.append(ids, np.uint32(end_id)).astype("<u4"))
                    length, start = len(ids) + 1, 0
                    while length - start > tiers[0]:
                        pool.add(n_docs, start, start + tiers[0])
                        start += tiers[0]
                    pool.add(n_docs, start, length)
                    n_docs += 1
                if pool.tokens >= pool_tokens:
                    yield emit(fill_windows(pool, tiers))
                    left = {doc for pieces in pool.pieces.values() for doc, _, _ in pieces}
                    held = {doc: held[doc] for doc in left}
        windows = fill_windows(pool, tiers)
        if pool.tokens:
            rest = [piece for pieces in pool.pieces.values() for piece in pieces]
            windows.append((tiers[0], rest))
        if windows:
            yield emit(windows)

    names = [field.split()[0] for field in PIECES.split(", ")] + ["ids"] * with_ids
    kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()] + [pa.list_(pa.int64())] * with_ids
    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return columns.mapInArrow(pack, PIECES + (", ids array<long>" if with_ids else ""))
