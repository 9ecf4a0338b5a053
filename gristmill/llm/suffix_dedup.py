"""Exact removal of long byte strings that an earlier document holds, by suffix arrays.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a document with a
smaller id. Comparing every string with every other would mean shuffling each text fifty times
over, so the work has three steps.

1. *Anchors.* Each string of ``LENGTH`` bytes is represented by the ``ANCHOR``-byte piece of it
   with the smallest hash. Equal strings have equal anchors. Every document shard sends its
   distinct anchor hashes, sorted, to merge tasks that each hold a range of hashes; a merge task
   finds by binary search which hashes other shards hold too. Most anchors occur once and end here.
2. *Suffix arrays.* The passages around shared anchors go to content shards, one copy of a
   passage from each document shard. A content shard sorts the suffixes of its passages by
   Larsson and Sadakane's refinement, computes common prefixes in Kasai's order, and finds for
   each string the smallest document that holds it.
3. *Removal.* The spans found go back to the document shards, which cut them out.

Rows: a null text is empty; ids are integers, compared as such, and rows that repeat an id belong
to one document; a null id counts as larger than all others; texts under ``LENGTH`` bytes stay
whole; columns other than the id and the text are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.textarrays import blocks, line_hashes, mix, utf8_bytes
from gristmill.sources.tables import table_path

LENGTH = 50
ANCHOR = 24
#: Bytes of text in a document shard, on average.
SHARD_BYTES = 8 << 20
#: Shards that hold an anchor beyond which its passages are spread over tasks string by string.
HOT_SHARDS = 256
#: Content shards for each document shard.
PARTS = 8
#: Bits of an anchor's hash that count. Anchors that agree by chance cost work, not results.
ANCHOR_BITS = np.uint64(2**64 - 2**16)
NO_ID = np.iinfo(np.int64).max


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position of ``data``."""
    padded = np.concatenate([data, np.zeros(ANCHOR + 8, dtype=np.uint8)])
    word = np.ndarray((len(data) + ANCHOR,), dtype="<u8", buffer=padded.data, strides=(1,))
    n = max(0, len(data) - ANCHOR + 1)
    hashes = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(8, ANCHOR, 8):
        hashes ^= hashes >> np.uint64(29)
        hashes += word[k:n + k]
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return mix(hashes)


class Passages(NamedTuple):
    """Runs of strings with the same anchor: where the first starts, how many, anchor hash."""
    starts: np.ndarray
    strings: np.ndarray
    anchors: np.ndarray


def passages(data: np.ndarray, offsets: np.ndarray) -> Passages:
    """The passages of a block of texts. No string crosses from one text to the next."""
    n = len(data) - LENGTH + 1
    if n < 1:
        return Passages(*(np.zeros(0, dtype=k) for k in (np.int64, np.int64, np.uint64)))
    smallest, width, window = anchor_hashes(data), 1, LENGTH - ANCHOR + 1
    while 2 * width <= window:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if window > width:
        smallest = np.minimum(smallest[:-(window - width)], smallest[window - width:])
    inside = np.zeros(n + 1, dtype=np.int32)
    sizes = np.diff(offsets)
    held = offsets[:-1][sizes >= LENGTH]
    np.add.at(inside, held, 1)
    np.add.at(inside, offsets[1:][sizes >= LENGTH] - LENGTH + 1, -1)
    inside = np.cumsum(inside[:n]) > 0
    first = np.ones(n, dtype=bool)
    first[1:] = (smallest[1:] != smallest[:-1]) | ~inside[:-1]
    first[held] = True
    first &= inside
    starts = np.flatnonzero(first)
    # A run ends where the next begins or where its text has no further string.
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(np.append(starts[1:], n), offsets[rows + 1] - LENGTH + 1)
    return Passages(starts, stops - starts, smallest[starts] & ANCHOR_BITS)


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All positions of ``data``, sorted by the bytes from there to the end.

    Larsson and Sadakane's refinement: ranks by the first 8 bytes, then again and again by the
    pair of ranks at a position and at the end of what is already sorted, which doubles the
    sorted length. Only groups that are still tied are sorted again.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    keys = np.ndarray((n,), dtype=">u8", buffer=padded.data, strides=(1,)).astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    # The last positions are padded with zeros and tie with real ones; their ranks settle it.
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    heads = np.flatnonzero(new)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
    sorted_to = 8
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        at = order[places]
        group, after = rank[at], rank[np.minimum(at + sorted_to, n)]
        # A suffix that has ended stands before those that go on, the shortest first.
        after = np.where(at + sorted_to > n, n - at - sorted_to - 1, after)
        by = np.lexsort((after, group))
        at, group, after = at[by], group[by], after[by]
        order[places] = at
        split = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        new[places] = split
        heads = np.flatnonzero(split)
        rank[at] = np.repeat(places[heads], np.diff(np.append(heads, len(places))))
        sorted_to *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int, lanes: int = 4096) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in ``order``, up to ``limit``.

    Kasai's order: positions are visited from left to right, for a position shares at least one
    byte less than the one before it. The text is cut into lanes that advance side by side.
    """
    n = len(order)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(limit + 16, dtype=np.uint8)])
    word = np.ndarray((n + limit + 8,), dtype="<u8", buffer=padded.data, strides=(1,))
    shared = np.zeros(n, dtype=np.int64)
    step = -(-n // lanes)
    at = np.arange(0, n, step)
    known = np.zeros(len(at), dtype=np.int64)
    for _ in range(step):
        live = at < n
        at, known = at[live], known[live]
        other = before[at]
        known = np.where(other < 0, 0, np.maximum(known - 1, 0))
        open_ = np.flatnonzero(other >= 0)
        while len(open_):
            # Eight bytes at a time; the lowest set bit tells the first that differs.
            k = known[open_]
            a, b = at[open_] + k, other[open_] + k
            unlike = word[a] ^ word[b]
            lowest = unlike & (~unlike + np.uint64(1))
            same = np.where(unlike == 0, 8, np.bitwise_count(lowest - np.uint64(1)) >> 3)
            same = np.minimum(same, np.minimum(n - np.maximum(a, b), limit - k))
            known[open_] = k + same
            open_ = open_[(same == 8) & (k + 8 < limit)]
        shared[at] = known
        at = at + 1
    return shared


def first_holders(data: np.ndarray, starts: np.ndarray, strings: np.ndarray,
                  docs: np.ndarray) -> np.ndarray:
    """For each passage's strings, laid end to end: the smallest document that holds the string.

    ``data`` is the passages' bytes, laid end to end; ``starts`` is where each begins.
    """
    order = suffix_array(data)
    shared = common_prefixes(data, order, LENGTH)[order]
    at = np.repeat(starts - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    holder = np.full(len(data), NO_ID, dtype=np.int64)
    holder[at] = np.repeat(docs, strings)
    heads = np.flatnonzero(shared < LENGTH)
    least = np.minimum.reduceat(holder[order], heads)
    found = np.empty(len(data), dtype=np.int64)
    found[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    return found[at]


def _bytes_of(data: np.ndarray, found: Passages) -> pa.Array:
    """The bytes of each passage as one binary column."""
    sizes = found.strings + LENGTH - 1
    ends = np.concatenate([[0], np.cumsum(sizes)])
    flat = data[np.arange(ends[-1]) + np.repeat(found.starts - ends[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes),
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(flat)])


class Shard:
    """The texts of a document shard in a fixed order, and their passages."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table.column("id")
        self.texts = table.select(["text"]).to_batches()
        parts = [utf8_bytes(batch.column("text")) for batch in self.texts]
        self.data = np.concatenate([np.zeros(0, dtype=np.uint8), *(data for data, _ in parts)])
        self.offsets = np.cumsum(np.concatenate([[0], *(np.diff(offsets) for _, offsets in parts)]))

    def search(self) -> None:
        """Find the passages of all texts, and the document each belongs to."""
        found, base = [], 0
        for block in blocks(self.texts):
            data, offsets = utf8_bytes(block.column("text"))
            own = passages(data, offsets)
            found.append(own._replace(starts=own.starts + base))
            base += len(data)
        self.found = Passages(*map(np.concatenate, zip(*found)))
        keys = pc.fill_null(self.ids, NO_ID).to_numpy()
        self.docs = keys[np.searchsorted(self.offsets, self.found.starts, "right") - 1]

    def pick(self, chosen: np.ndarray) -> Passages:
        return Passages(*(x[chosen] for x in self.found))

    def repeated(self) -> np.ndarray:
        """Passages whose anchor several documents of this shard hold."""
        order = np.lexsort((self.docs, self.found.anchors))
        anchors, docs = self.found.anchors[order], self.docs[order]
        heads = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) \
            if len(anchors) else np.zeros(0, dtype=np.int64)
        lasts = np.append(heads[1:], len(anchors)) - 1
        out = np.zeros(len(anchors), dtype=bool)
        if len(heads):
            out[order] = np.repeat(docs[heads] != docs[lasts], lasts - heads + 1)
        return out

    def later_copies(self, chosen: np.ndarray) -> np.ndarray:
        """Of the chosen passages, those that an earlier document of this shard holds whole."""
        if not len(chosen):
            return np.zeros(0, dtype=bool)
        codes = pc.dictionary_encode(_bytes_of(self.data, self.pick(chosen))).indices.to_numpy()
        first = np.full(codes.max() + 1, NO_ID)
        np.minimum.at(first, codes, self.docs[chosen])
        return self.docs[chosen] > first[codes]


def _packed(values: np.ndarray, kind: str) -> bytes:
    """An array of numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values, dtype=kind).view(np.uint8)
    planes = planes.reshape(len(values), np.dtype(kind).itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    width = np.dtype(kind).itemsize
    planes = (np.frombuffer(zstandard.decompress(x), dtype=np.uint8) for x in column.to_pylist())
    return [np.ascontiguousarray(x.reshape(width, -1).T).view(kind).ravel() for x in planes]


def _spread(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by range of hash; the parts that occur, and where each begins and ends."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.lexsort((keys, part))
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    return order, np.flatnonzero(np.diff(cuts)), cuts


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shard_bytes: int = SHARD_BYTES, hot_shards: int = HOT_SHARDS) -> DataFrame:
    """Cut repeated strings out of each text: (id, n_bytes, n_removed, n_spans, kept).

    ``kept`` is binary, for a cut may fall within a character.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-total // shard_bytes))
    key = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    sharded = source.withColumn("shard", key).repartition(shards, "shard")

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        own = Shard(table)
        own.search()
        hashes = np.unique(own.found.anchors)
        order, parts, cuts = _spread(hashes, shards)
        return pa.table({"part": pa.array(parts, pa.int32()),
                         "shard": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "hashes": pa.array([_packed(hashes[cuts[p]:cuts[p + 1]], "<u8")
                                             for p in parts], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        runs = _unpacked(table.column("hashes"), "<u8")
        merged = np.sort(np.concatenate(runs))
        heads = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1]]))
        holders = np.diff(np.append(heads, len(merged)))
        shared, holders = merged[heads][holders > 1], holders[holders > 1]
        rows = []
        for shard, run in zip(table.column("shard").to_pylist(), runs):
            if not len(shared):
                break
            place = np.minimum(np.searchsorted(shared, run), len(shared) - 1)
            found = shared[place] == run
            if found.any():
                rows.append((shard, _packed(run[found], "<u8"),
                             _packed(holders[place[found]] > hot_shards, "?")))
        return pa.table([pa.array(c, k) for c, k in
                         zip(list(zip(*rows)) or [[]] * 3, (pa.int32(), pa.binary(), pa.binary()))],
                        names=["shard", "hashes", "hot"])

    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        kinds = {"part": pa.int32(), "shard": pa.int32(), "starts": pa.binary(), "docs": pa.binary(),
                 "strings": pa.binary(), "anchors": pa.binary(), "data": pa.binary()}
        if not table.num_rows:
            return pa.table({k: pa.array([], v) for k, v in kinds.items()})
        own = Shard(table)
        own.search()
        known = np.concatenate([np.zeros(0, "<u8"), *_unpacked(shared.column("hashes"), "<u8")])
        hot = np.concatenate([np.zeros(0, "?"), *_unpacked(shared.column("hot"), "?")])
        chosen = np.flatnonzero(own.repeated() | np.isin(own.found.anchors, known))
        copies = own.later_copies(chosen)
        done = own.pick(chosen[copies])
        chosen = chosen[~copies]
        found, owners = own.pick(chosen), own.docs[chosen]
        is_hot = np.isin(found.anchors, known[hot])
        if is_hot.any():
            # Strings around a hot anchor go each to the shard of its own hash.
            times = np.where(is_hot, found.strings, 1)
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            each = np.repeat(is_hot, times)
            starts = np.repeat(found.starts, times) + nth
            strings = np.where(each, 1, np.repeat(found.strings, times))
            keys = np.repeat(found.anchors, times)
            keys[each] = line_hashes(own.data, starts[each], starts[each] + LENGTH)
            found, owners = Passages(starts, strings, keys), np.repeat(owners, times)
        order, parts, cuts = _spread(found.anchors, PARTS * shards)
        shard = table.column("shard")[0].as_py()
        # What this shard can settle alone passes through, in a part of its own.
        rows = [(-1 - shard, shard, _packed(done.starts, "<i8"),
                 _packed(done.starts + done.strings + LENGTH - 1, "<i8"), b"", b"", b"")]
        for p in parts:
            at = order[cuts[p]:cuts[p + 1]]
            mine = Passages(*(x[at] for x in found))
            rows.append((p, shard, _packed(mine.starts, "<i8"),
                         _packed(owners[at], "<i8"), _packed(mine.strings, "<i4"),
                         _packed(mine.anchors, "<u8"),
                         zstandard.compress(_bytes_of(own.data, mine).buffers()[2], 1)))
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.table({k: pa.array(c, v) for (k, v), c in zip(kinds.items(), columns)})

    def settle(table: pa.Table) -> pa.Table:
        if table.column("part")[0].as_py() < 0:
            return table.select(["shard", "starts", "docs"]).rename_columns(["shard", "low", "high"])
        starts, owners = (_unpacked(table.column(c), "<i8") for c in ("starts", "docs"))
        counts = [len(x) for x in starts]
        starts, owners = np.concatenate(starts), np.concatenate(owners)
        strings = np.concatenate(_unpacked(table.column("strings"), "<i4")).astype(np.int64)
        data = np.frombuffer(b"".join(
            map(zstandard.decompress, table.column("data").to_pylist())), dtype=np.uint8)
        sizes = strings + LENGTH - 1
        begins = np.cumsum(sizes) - sizes
        same = pc.dictionary_encode(_bytes_of(data, Passages(begins, strings, strings)))
        codes, distinct = same.indices.to_numpy(), len(same.dictionary)
        first = np.full(distinct, NO_ID)
        np.minimum.at(first, codes, owners)
        example = np.empty(distinct, dtype=np.int64)
        example[codes[::-1]] = np.arange(len(codes))[::-1]
        # Each different passage counts once, for its smallest document. Equal strings have equal
        # anchors, so only anchors with several passages need the suffix array.
        kept = strings[example]
        anchors = np.concatenate(_unpacked(table.column("anchors"), "<u8"))[example]
        kinds, group = np.unique(anchors, return_inverse=True)
        mixed = np.flatnonzero(np.bincount(group, minlength=len(kinds))[group] > 1)
        least = np.repeat(first, kept)
        if len(mixed):
            several = Passages(begins[example[mixed]], kept[mixed], anchors[mixed])
            _, ends, flat = _bytes_of(data, several).buffers()
            found = first_holders(np.frombuffer(flat, dtype=np.uint8),
                                  np.frombuffer(ends, dtype=np.int64)[:-1], several.strings, first[mixed])
            least[np.repeat(np.isin(np.arange(distinct), mixed), kept)] = found
        base = np.cumsum(kept) - kept
        string = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
        gone = least[np.repeat(base[codes], strings) + string] < np.repeat(owners, strings)
        where = np.repeat(starts, strings) + string
        shard = np.repeat(np.repeat(table.column("shard").to_numpy(), counts), strings)
        where, shard = where[gone], shard[gone]
        cut = np.flatnonzero(np.concatenate([[True], (np.diff(where) != 1) | (np.diff(shard) != 0)])) \
            if len(where) else np.zeros(0, dtype=np.int64)
        stop = np.append(cut[1:], len(where))[:len(cut)] - 1
        low, high, shard = where[cut], where[stop] + LENGTH, shard[cut]
        order = np.argsort(shard, kind="stable")
        low, high, shard = low[order], high[order], shard[order]
        names = np.unique(shard)
        bounds = np.append(np.searchsorted(shard, names), len(shard))
        pieces = lambda x: pa.array([_packed(x[a:b], "<i8") for a, b in zip(bounds, bounds[1:])],
                                    pa.binary())
        return pa.table({"shard": pa.array(names, pa.int32()), "low": pieces(low), "high": pieces(high)})

    def cut_out(table: pa.Table, spans: pa.Table) -> pa.Table:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
        if not table.num_rows:
            return pa.table([pa.array([], k) for k in kinds], names=names)
        own = Shard(table)
        low, high = (np.concatenate([np.zeros(0, "<i8"), *_unpacked(spans.column(c), "<i8")])
                     for c in ("low", "high"))
        depth = np.bincount(low, minlength=len(own.data) + 1) - np.bincount(high, minlength=len(own.data) + 1)
        gone = np.cumsum(depth)[:len(own.data)] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        edges = own.offsets[1:-1]
        edges = edges[edges < len(gone)]
        begins[edges] = gone[edges]
        sums = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[own.offsets])
        kept = own.data[~gone].tobytes()
        removed = sums(gone)
        ends = np.concatenate([[0], np.cumsum(np.diff(own.offsets) - removed)])
        return pa.table([own.ids, pa.array(np.diff(own.offsets)), pa.array(removed), pa.array(sums(begins)),
                         pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], names=names)

    grouped = sharded.groupBy("shard")
    shared = (grouped.applyInArrow(anchors, "part int, shard int, hashes binary")
              .groupBy("part").applyInArrow(merge, "shard int, hashes binary, hot binary"))
    sent = grouped.cogroup(shared.repartition(shards, "shard").groupBy("shard")).applyInArrow(
        send, "part int, shard int, starts binary, docs binary, strings binary, anchors binary, data binary")
    spans = sent.groupBy("part").applyInArrow(settle, "shard int, low binary, high binary")
    return grouped.cogroup(spans.repartition(shards, "shard").groupBy("shard")).applyInArrow(
        cut_out, "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those that repeat an earlier document, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(table_path(root, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
