"""Runs of repeated passages: stretches of words that recur with a fixed period.

A run is a stretch whose words at a distance of its period ``q`` are equal,
with ``q`` the smallest such distance, at least ``4 * q`` and at least 6 words
long, and longer by no neighbouring word.  Loops of a text generator or of a
broken export look like this.

Runs are found by convolution at dyadic scales.  A run with a period from
``scale`` to ``2 * scale`` holds at least two neighbouring blocks of ``scale``
words that occur again one period later.  The sum of squared differences
between a block and every place in the window behind it is a correlation,
computed for all blocks at once by a number-theoretic transform; it is zero
where the block recurs.  Neighbouring blocks that recur at the same distance
seed a run, whose ends are then found word by word.  Blocks inside a run of a
shorter period only find that run again and are passed over, so the work
grows with the words times the square of their logarithm, also for a text that
repeats one word.

Sums are exact integers modulo a prime.  A true recurrence always gives zero;
a zero by chance is thrown out when the words themselves are compared.

Defined cases: a null or empty text has no words and no runs.  Every row
counts for itself, repeated ones too.  Runs never cross from one row's text
to another's.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS, LEAST_WORDS = 4, 6
PRIME, ROOT = 7 * 2**20 + 1, 3  # ROOT generates all residues, so transforms of up to 2**20 numbers exist
DIGIT = 64  # numbers per matrix product: 64 * PRIME**2 is below 2**53, so doubles stay exact
LONGEST_BLOCK = 2**19
NUMBERS_AT_ONCE = 2**16
WORDS_AT_ONCE = 2**20


def _residue(numbers: np.ndarray) -> np.ndarray:
    part = numbers / PRIME
    np.floor(part, out=part)
    part *= PRIME
    return np.subtract(numbers, part, out=part)


def _powers(root: int, rows: int, columns: int) -> np.ndarray:
    """``root ** (row * column)``."""
    table = np.ones((rows, columns))
    for row in range(1, rows):
        step = pow(root, row, PRIME)
        line = [1]
        for _ in range(columns - 1):
            line.append(line[-1] * step % PRIME)
        table[row] = line
    return table


class Transform:
    """The number-theoretic transform of rows of ``size`` numbers, a power of two, as matrix products."""

    def __init__(self, size: int, root: int):
        digit = min(size, DIGIT)
        self.rest = size // digit
        self.matrix = _powers(pow(root, self.rest, PRIME), digit, digit)
        if self.rest > 1:
            self.twist = _powers(root, digit, self.rest)
            self.inner = Transform(self.rest, pow(root, digit, PRIME))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        digit = len(self.matrix)
        if self.rest == 1:
            return _residue(rows @ self.matrix)
        mixed = _residue(self.matrix @ rows.reshape(-1, digit, self.rest))
        mixed = self.inner(_residue(mixed * self.twist).reshape(-1, self.rest))
        return mixed.reshape(-1, digit, self.rest).transpose(0, 2, 1).reshape(rows.shape)


class Recurrence:
    """Finds where blocks of ``size`` numbers recur in windows of twice that length."""

    def __init__(self, size: int):
        root = pow(ROOT, (PRIME - 1) // (2 * size), PRIME)
        self.size = size
        self.forward = Transform(2 * size, root)
        self.backward = Transform(2 * size, pow(root, -1, PRIME))
        self.share = float(pow(2 * size, -1, PRIME))

    def __call__(self, blocks: np.ndarray, windows: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """For every block whether it stands at each of the first ``size`` places of its window.

        ``squares`` holds for each place the sum of squares of the block and of what stands there.
        """
        padded = np.concatenate([blocks, np.zeros_like(blocks)], axis=1)
        spectrum = _residue(self.backward(padded) * self.forward(windows))
        product = _residue(self.backward(spectrum)[:, : self.size] * self.share)
        return _residue(squares - 2 * product) == 0


def recurring_blocks(words: np.ndarray, scale: int, finder: Recurrence) -> tuple[np.ndarray, np.ndarray]:
    """Distances from ``scale`` to below ``2 * scale`` and the numbers of the blocks that recur there."""
    size, count = finder.size, len(words) // scale
    padded = np.concatenate([words, np.zeros(3 * scale)])
    starts, windows = sliding_window_view(padded, size), sliding_window_view(padded, 2 * size)
    total = np.concatenate([[0], np.cumsum(_residue(padded * padded))])
    square = total[size:] - total[:-size]  # of the words from each place on
    squares = sliding_window_view(square, size)
    step = max(1, NUMBERS_AT_ONCE // (2 * size))
    distances, blocks = [], []
    for offset in range(scale, 2 * scale, size):
        for first in range(0, count, step):
            begin, end = first * scale, min(first + step, count) * scale
            places = slice(begin + offset, end + offset, scale)
            hits = finder(starts[begin:end:scale], windows[places], squares[places] + square[begin:end:scale, None])
            block, place = np.nonzero(hits)
            distances.append(place + offset)
            blocks.append(block + first)
    return np.concatenate(distances), np.concatenate(blocks)


def find_runs(words: np.ndarray, reach: dict[int, int] | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``, positive numbers that stand for words.

    ``reach`` gives for a scale how many of the leading words can hold runs of
    its periods; by default all of them can.
    """
    found: list[tuple[int, int, int]] = []
    known_end = np.zeros(len(words) + 1, np.int64)  # where the furthest known run from here or before ends
    scale = 1
    while LEAST_PERIODS * scale <= len(words):
        part = words[: reach[scale]] if reach else words
        if len(part) < LEAST_PERIODS * scale:
            break
        finder = _finder(min(scale, LONGEST_BLOCK))
        distance, block = recurring_blocks(part, scale, finder)
        runs = set()
        for start, end, period in _seeds(distance, block, scale, finder.size, known_end):
            runs.update(_runs_around(part, start - scale, end + 2 * scale, period))
        found.extend(runs)
        for start, length, _ in runs:
            known_end[start] = max(known_end[start], start + length)
        np.maximum.accumulate(known_end, out=known_end)
        scale *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


_finders: dict[int, Recurrence] = {}


def _finder(size: int) -> Recurrence:
    if size not in _finders:
        _finders[size] = Recurrence(size)
    return _finders[size]


def _seeds(
    distance: np.ndarray, block: np.ndarray, scale: int, size: int, known_end: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of neighbouring blocks that recur at one distance, enough of them for a run."""
    if not len(distance):
        return
    order = np.lexsort((block, distance))
    distance, block = distance[order], block[order]
    first = np.flatnonzero(np.diff(distance, prepend=-1) | (np.diff(block, prepend=-1) != 1))
    count = np.diff(first, append=len(block))
    period, start = distance[first], block[first] * scale
    end = start + (count - 1) * scale + size
    enough = count >= ((LEAST_PERIODS - 1) * period + 1) // scale - 1
    new = enough & (known_end[start] < end + period)
    yield from zip(start[new].tolist(), end[new].tolist(), period[new].tolist())


def _runs_around(words: np.ndarray, low: int, high: int, period: int) -> Iterator[tuple[int, int, int]]:
    """Runs of ``period`` whose words, but for the last period, lie between ``low`` and ``high``."""
    low, high = max(low, 0), min(high, len(words) - period)
    equal = words[low:high] == words[low + period : high + period]
    edges = np.flatnonzero(np.diff(equal, prepend=False, append=False)).reshape(-1, 2)
    for start, end in edges.tolist():
        length = end - start + period
        if length >= max(LEAST_WORDS, LEAST_PERIODS * period):
            yield low + start, length, period


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, given as its words."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))  # long texts first: only they hold long periods
    words = [word for i in order for word in texts[i]]
    codes = pa.array(words, pa.binary()).dictionary_encode()
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + 1)])
    line = np.zeros(starts[-1])
    breaks = starts[1:] - 1
    is_word = np.ones(len(line), bool)
    is_word[breaks] = False
    line[is_word] = codes.indices.to_numpy() + 1
    line[breaks] = len(codes.dictionary) + 1 + np.arange(len(order))  # every end differs from all else
    reach, scale = {}, 1
    while LEAST_PERIODS * scale <= len(line):
        reach[scale] = int(starts[np.count_nonzero(lengths >= LEAST_PERIODS * scale)])
        scale *= 2
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(line, reach):
        at = int(np.searchsorted(starts, start, side="right")) - 1
        runs[order[at]].append((start - int(starts[at]), length, period))
    return runs


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, with only the first period left of every run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(word for word, keep in zip(words, kept.tolist()) if keep)


RUNS = pa.list_(pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64())))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, short = [], []
        for group in _groups([(text.as_py() or b"").split() for text in batch.column(1)]):
            for words, found in zip(group, runs_of_texts(group)):
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                short.append(collapsed(words, found).decode())
        columns = [batch.column(0), pa.array(runs, RUNS), pa.array(short, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def _groups(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """``texts`` in order, in groups that end when they hold ``WORDS_AT_ONCE`` words."""
    first = size = 0
    for i, words in enumerate(texts, 1):
        size += len(words)
        if size >= WORDS_AT_ONCE or i == len(texts):
            yield texts[first:i]
            first, size = i, 0


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, its ``runs`` (start, length, period; by start, then period) and ``collapsed`` text.

    Words are split at space and the ASCII controls 9 to 13 and numbered from 0.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(_scan, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The number of runs of every document, its longest run, and hashes of all runs and of the collapsed text.

    Of runs of equal length the one that starts first counts, then the one of
    smallest period; a document without runs has nulls there.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("order"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = periodic_runs(docs).withColumn("longest", longest)
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
