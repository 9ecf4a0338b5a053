"""Whole text columns as NumPy byte arrays: blocks of rows, words and n-gram hashes.

Tasks that read texts in Python take them in Arrow batches. The helpers here cut a batch into
blocks of bounded size and find words and hashes for all rows of a block at once, so that no
Python code runs per word. A text is never cut: a block holds at least one whole row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one block holds, unless a single text is longer.
BLOCK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: ASCII letters in lower case, digits and every byte of a non-ASCII character; 0 for the rest.
FOLDED = np.zeros(256, dtype=np.uint8)
FOLDED[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
FOLDED[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
FOLDED[128:] = np.arange(128, 256)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most ``max_bytes``, or one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and the n + 1 offsets of its rows.

    A null is an empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``codes[start:end]`` of unsigned 64-bit codes.

    Equal spans have equal hashes wherever they stand.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=sums[1:])
    back = _powers(_BASE_INVERSE, len(codes) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a block: where each starts and ends, its row and its hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, folded: bool):
        kept = FOLDED[data] if folded else data
        inside = kept != 0 if folded else ~WHITE_SPACE[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.hashes = span_hashes(_BYTE_CODES[kept], self.starts, self.ends)
        #: Index of the first word of each row, and of the end: row i has words[i]:words[i + 1].
        self.offsets = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.offsets)
        self.rows = np.repeat(np.arange(len(offsets) - 1), self.counts)


def line_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span of a block."""
    return span_hashes(_BYTE_CODES[data], starts, ends)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words in each row, and the n-gram offsets of the rows.

    A row of one to ``n - 1`` words has one n-gram, made of all its words; a row without words
    has none. Row i has ``hashes[offsets[i]:offsets[i + 1]]``, in text order.
    """
    counts = np.where(words.counts >= n, words.counts - n + 1, np.minimum(words.counts, 1))
    offsets = np.concatenate([[0], np.cumsum(counts)])
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(offsets[-1]) - offsets[rows] + words.offsets[rows]
    hashes = np.zeros(len(starts), dtype=np.uint64)
    ends = words.offsets[rows + 1]
    padded = np.concatenate([words.hashes, np.zeros(n, dtype=np.uint64)])
    short = bool((words.counts < n).any())
    for k in range(n):
        part = padded[starts + k]
        if short:
            part = np.where(starts + k < ends, part, np.uint64(0))
        hashes = (hashes + part) * np.uint64(_BASE)
        hashes ^= hashes >> np.uint64(29)
    return mix(hashes), offsets
