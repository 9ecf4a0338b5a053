"""Benchmark decontamination: find the items of a benchmark inside longer texts.

A text is compared in windows as long as the item. Windows are placed wherever the text shares
a five-word shingle with an item, since no other window can be similar. Each window gets a
128-bit SimHash of its shingles. The items' fingerprints lie in a multi-index: eight tables of
16-bit blocks, in which a window looks up its own values and all those up to three bits off. Two
fingerprints within 31 bits agree in some block up to three bits, so the tables return every item
within that radius. The
weighted Jaccard similarity of the shingles, counted with their repeats, then decides exactly.
At a similarity of 0.8 fingerprints differ in 19 bits on average, with a deviation of 4.

Rows: nulls and empty texts hold no item; items of fewer than five words are too short to be
told from common speech and are left out; repeated rows are searched each; columns other than
those named are ignored. Without items nothing is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.textarrays import Words, blocks, mix, ngrams, utf8_bytes
from gristmill.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
BLOCKS, OFF = 8, 3
RADIUS = BLOCKS * (OFF + 1) - 1
#: The differences of at most ``OFF`` bits between two 16-bit values.
NEAR = np.array([sum(1 << b for b in bits) for n in range(OFF + 1)
                 for bits in combinations(range(16), n)], dtype=np.uint16)
#: Bytes of items that one pass over the texts looks for, about 100,000 items of 30 words. Their index
#: takes some 150 MB in a task. A larger benchmark takes several passes.
PASS_BYTES = 16 << 20
#: Table entries that are looked at together, to bound a task's memory.
LOOKUPS = 1 << 22


class Index(NamedTuple):
    """The items of one pass."""
    ids: np.ndarray
    #: Shingles of the items, sorted by hash, with each one's place in its item and item length.
    shingles: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    #: Which leading bits of a hash occur among the shingles; a power of two long.
    filter: np.ndarray
    fingerprints: np.ndarray
    #: Items by block and value: ``members[heads[key]:heads[key + 1]]``.
    heads: np.ndarray
    members: np.ndarray
    #: Each item's distinct shingles and their counts, sorted.
    weights: list[tuple[np.ndarray, np.ndarray]]


def fingerprints(shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The SimHash of each span of shingles, as eight 16-bit blocks."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    halves = np.stack([shingles[at], mix(shingles[at] ^ np.uint64(0x5851F42D4C957F2D))], axis=1)
    bits = np.unpackbits(halves.view(np.uint8), axis=1)
    ones = np.add.reduceat(bits, ends - sizes, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > sizes[:, None], axis=1).view("<u2")


def build_index(ids: np.ndarray, texts: pa.Array) -> Index | None:
    """The index of a list of items, or None if none has five words."""
    words = Words(*utf8_bytes(texts), folded=True)
    hashes, offsets = ngrams(words, SHINGLE)
    usable = np.flatnonzero(words.counts >= SHINGLE)
    if not len(usable):
        return None
    sizes = np.diff(offsets)[usable]
    prints = np.concatenate([fingerprints(hashes, offsets[usable[i:i + 4096]], sizes[i:i + 4096])
                             for i in range(0, len(usable), 4096)])
    keys = (prints + (np.arange(BLOCKS, dtype=np.int64) << 16)).ravel()
    order = np.argsort(keys, kind="stable")
    heads = np.searchsorted(keys[order], np.arange((BLOCKS << 16) + 1)).astype(np.int32)
    members = (order // BLOCKS).astype(np.int32)

    at = np.concatenate([np.arange(offsets[i], offsets[i + 1]) for i in usable])
    places = (at - np.repeat(offsets[usable], sizes)).astype(np.int32)
    lengths = np.repeat(sizes, sizes).astype(np.int32)
    by_hash = np.lexsort((lengths, places, hashes[at]))
    shingles, places, lengths = hashes[at][by_hash], places[by_hash], lengths[by_hash]
    new = np.append(True, (np.diff(shingles) != 0) | (np.diff(places) != 0) | (np.diff(lengths) != 0))
    # Eight places for each shingle, so that few others pass.
    known = np.zeros(1 << (8 * len(at)).bit_length(), dtype=bool)
    known[_leading(hashes[at], known)] = True
    weights = [np.unique(hashes[offsets[i]:offsets[i + 1]], return_counts=True) for i in usable]
    return Index(ids[usable], shingles[new], places[new], lengths[new], known,
                 prints, heads, members, weights)


def _leading(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The places of hashes in a table whose length is a power of two."""
    return hashes >> np.uint64(65 - len(table).bit_length())


def _windows(hashes: np.ndarray, offsets: np.ndarray, index: Index) -> np.ndarray:
    """Distinct (row, start, size) of the windows that share a shingle with an item in place."""
    at = np.flatnonzero(index.filter[_leading(hashes, index.filter)])
    low, high = (np.searchsorted(index.shingles, hashes[at], side) for side in ("left", "right"))
    times = high - low
    ends = np.cumsum(times)
    entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + times, times)
    at = np.repeat(at, times)
    rows = np.searchsorted(offsets, at, "right") - 1
    starts = np.maximum(at - index.places[entry], offsets[rows])
    sizes = np.minimum(index.lengths[entry], offsets[rows + 1] - starts)
    return np.unique(np.stack([rows, starts, sizes], axis=1), axis=0)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of shingles: shared counts over all counts."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def _candidates(prints: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a window's fingerprint and an item's that differ in at most ``RADIUS`` bits."""
    keys = ((prints[:, :, None] ^ NEAR) + (np.arange(BLOCKS, dtype=np.int32) << 16)[None, :, None]).ravel()
    first = index.heads[keys]
    counts = index.heads[keys + 1] - first
    held = np.flatnonzero(counts)
    first, counts = first[held].astype(np.int64), counts[held]
    ends = np.cumsum(counts, dtype=np.int64)
    items = index.members[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)]
    windows = np.repeat(held // (BLOCKS * len(NEAR)), counts)
    near = np.bitwise_count(prints[windows] ^ index.fingerprints[items]).sum(axis=1) <= RADIUS
    # A pair may agree in several blocks.
    return np.divmod(np.unique(windows[near] * len(index.ids) + items[near]), len(index.ids))


def search(texts: pa.Array, index: Index) -> list[tuple[int, int, int, float]]:
    """The best window of each (text, item) pair that is similar enough: row, item, first word
    of the window, and similarity."""
    hashes, offsets = ngrams(Words(*utf8_bytes(texts), folded=True), SHINGLE)
    windows = _windows(hashes, offsets, index)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    step = max(1, LOOKUPS // (BLOCKS * len(NEAR) + len(index.ids)))
    for low in range(0, len(windows), step):
        part = windows[low:low + step]
        pairs = _candidates(fingerprints(hashes, part[:, 1], part[:, 2]), index)
        for w, i in zip(*(x.tolist() for x in pairs)):
            row, start, size = part[w].tolist()
            found = similarity(np.unique(hashes[start:start + size], return_counts=True), index.weights[i])
            if found >= SIMILARITY and (found, -start) > best.get((row, i), (0.0, 0)):
                best[row, i] = (found, -start)
    return [(row, i, -start - int(offsets[row]), found) for (row, i), (found, start) in best.items()]


def _indexes(items: DataFrame, item_id: str, text_col: str) -> Iterator[Index]:
    """One index for each pass, of about ``PASS_BYTES`` of items."""
    items = items.select(F.col(item_id).cast("long").alias("id"), F.col(text_col).alias("text"))
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).toArrow().combine_chunks()
        index = build_index(rows["id"].to_numpy(), rows["text"].combine_chunks()) if rows.num_rows else None
        if index:
            yield index


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The items found in each text: (id, item_id, first_word, similarity). Nothing is shuffled."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, item_id long, first_word long, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Index(*shared.value)
            for block in blocks(batches):
                rows = search(block.column("text"), index)
                if rows:
                    row, item, start, score = zip(*rows)
                    yield pa.record_batch([block.column("id").take(pa.array(row)),
                                           pa.array(index.ids[list(item)]), pa.array(start, pa.int64()),
                                           pa.array(score)],
                                          names=["id", "item_id", "first_word", "similarity"])

        found = found.union(source.mapInArrow(run, schema))
    return found.withColumnRenamed("id", id_col)


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows whose text holds no item, with all their columns."""
    for index in _indexes(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(tuple(index))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Index(*shared.value)
            for block in blocks(batches, text_col):
                clean = np.ones(block.num_rows, dtype=bool)
                clean[[row for row, *_ in search(block.column(text_col), index)]] = False
                yield block.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds, exactly or nearly."""
    return leaks(spark.read.parquet(table_path(root, "documents")),
                 spark.read.parquet(table_path(root, "benchmark")))
