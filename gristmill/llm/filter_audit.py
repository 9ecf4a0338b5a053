"""How text filters interact: what each removes, alone and after others, in every order.

One pass over the bytes of a text finds what the filters need. A table maps each byte to its kind,
and a second one maps the state before it and its kind to what happens there: a word begins or ends,
a character begins, a capital or a symbol stands there. Word spans go into a hash table that compares
their bytes, so distinct words are counted exactly.

Five filters are audited, each named by a letter: A too few words, B too few different words, C too
many capitals, D a symbol of markup or code, E a copy of another text. Each document fails some set of
them. There are 32 such sets, and their counts in each part of the corpus say what any order of the
filters would keep and remove.

Rows: a null text is empty; of equal texts one passes filter E, that with the smallest id, and a null
id is the largest; rows that repeat an id are documents of their own; a document without a part or
label has the empty part or no label; a document with several label rows has every label that one of
them gives; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.textarrays import WHITE_SPACE, blocks, line_hashes, mix, utf8_bytes
from gristmill.sources.tables import table_path

FILTERS = "ABCDE"
MIN_WORDS = 200
#: Different words, and capitals among all characters, in hundredths.
MIN_DIFFERENT = 50
MAX_CAPITALS = 3
SYMBOLS = b"#$%&*|"

#: Kinds of bytes: white space, the rest of a character, a capital, a symbol, and any other.
SPACE, INNER, CAPITAL, SYMBOL, OTHER = range(5)
KINDS = np.full(256, OTHER, dtype=np.uint8)
KINDS[WHITE_SPACE] = SPACE
KINDS[0x80:0xC0] = INNER
KINDS[ord("A"):ord("Z") + 1] = CAPITAL
KINDS[list(SYMBOLS)] = SYMBOL

#: What can happen at a byte.
WORD_BEGINS, WORD_ENDED, CHARACTER, IS_CAPITAL, IS_SYMBOL = (1 << i for i in range(5))


def _events() -> np.ndarray:
    """What happens at a byte of each kind (column), outside of a word and inside one (row)."""
    table = np.zeros((2, 5), dtype=np.uint8)
    table[:, [SPACE, CAPITAL, SYMBOL, OTHER]] |= CHARACTER
    table[:, CAPITAL] |= IS_CAPITAL
    table[:, SYMBOL] |= IS_SYMBOL
    table[0, INNER:] |= WORD_BEGINS
    table[1, SPACE] |= WORD_ENDED
    return table


EVENTS = _events()
#: Words longer than this are compared one by one.
LONG_WORD = 256


def _same_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the spans of the given sizes from ``a`` and from ``b`` hold the same bytes."""
    word = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data.data, strides=(1,))
    same = np.ones(len(a), dtype=bool)
    for i in np.flatnonzero(sizes > LONG_WORD):
        same[i] = np.array_equal(data[a[i]:a[i] + sizes[i]], data[b[i]:b[i] + sizes[i]])
    open_, at = np.flatnonzero(sizes <= LONG_WORD), 0
    while len(open_):
        unlike = word[a[open_] + at] ^ word[b[open_] + at]
        # Bits beyond the end of a span don't count.
        beyond = np.maximum(8 - (sizes[open_] - at), 0).astype(np.uint64) * np.uint64(8)
        same[open_] = (unlike << beyond) == 0
        at += 8
        open_ = open_[same[open_] & (sizes[open_] > at)]
    return same


def different_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray,
                    hashes: np.ndarray | None = None) -> np.ndarray:
    """The first-inserted of each row's equal words, as indices, by a hash table of word spans.

    All words look at their slot at once. A free slot takes one of those that want it. A word equal to
    the one in its slot is settled; any other moves on to the next slot.
    """
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    hashes = line_hashes(data, starts, ends) if hashes is None else hashes
    size = 1 << max(1, 2 * len(starts)).bit_length()
    slot = (mix(hashes + rows.astype(np.uint64)) & np.uint64(size - 1)).astype(np.int64)
    table = np.full(size, -1, dtype=np.int64)
    left = np.arange(len(starts))
    while len(left):
        free = left[table[slot[left]] < 0]
        table[slot[free]] = free
        held = table[slot[left]]
        sizes = ends[left] - starts[left]
        equal = (rows[held] == rows[left]) & (ends[held] - starts[held] == sizes)
        equal[equal] = _same_bytes(padded, starts[left[equal]], starts[held[equal]], sizes[equal])
        left = left[~equal]
        slot[left] = (slot[left] + 1) & (size - 1)
    return table[table >= 0]


def count_text(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, different words, characters, capitals and symbols of each text."""
    data, offsets = utf8_bytes(texts)
    kinds = KINDS[data]
    inside = np.zeros(len(data), dtype=np.uint8)
    inside[1:] = kinds[:-1] != SPACE
    # Each text starts outside of a word; one that ends within a word ends it there.
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cut = edges[inside[edges] > 0]
    inside[edges] = 0
    events = EVENTS[inside, kinds]
    starts = np.flatnonzero(events & WORD_BEGINS)
    ends = np.flatnonzero(events & WORD_ENDED)
    last = [len(data)] if len(data) and kinds[-1] != SPACE else []
    ends = np.sort(np.concatenate([ends, cut, last]).astype(np.int64), kind="stable")
    rows = np.searchsorted(offsets, starts, "right") - 1
    n = len(offsets) - 1
    count = lambda event: np.diff(np.searchsorted(np.flatnonzero(events & event), offsets))
    return {"n_words": np.bincount(rows, minlength=n),
            "n_different": np.bincount(rows[different_words(data, starts, ends, rows)], minlength=n),
            "n_characters": count(CHARACTER), "n_capitals": count(IS_CAPITAL), "n_symbols": count(IS_SYMBOL)}


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per document: (id, part, digest of the text, n_words, n_different, n_characters, n_capitals, n_symbols)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_bytes(block.column("text"))
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
            counts = count_text(block.column("text"))
            yield pa.record_batch([block.column("id"), block.column("part"), pa.array(digests, pa.binary()),
                                   *map(pa.array, counts.values())], names=["id", "part", "digest", *counts])

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                         F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, part string, digest binary, n_words long, n_different long, "
                                  "n_characters long, n_capitals long, n_symbols long")


def failure_sets(facts: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """(part, failed, n, good, toxic): documents of each part by the set of filters that they fail.

    ``failed`` has bit i set for the filter i of ``FILTERS``. ``labels`` has (id, quality, toxic).
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rules = [F.col("n_words") < MIN_WORDS,
             100 * F.col("n_different") < MIN_DIFFERENT * F.col("n_words"),
             100 * F.col("n_capitals") > MAX_CAPITALS * F.col("n_characters"),
             F.col("n_symbols") > 0]
    failed = sum((rule.cast("int") * (1 << i) for i, rule in enumerate(rules)), F.lit(0))
    kind = ["part", "failed", "good", "toxic"]
    marked = facts.join(marks, "id", "left").select(
        "digest", F.struct(F.col("id").isNull().alias("unnamed"), "id").alias("place"), "part", failed.alias("failed"),
        F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    # Copies are counted by kind before they meet, so a text with many of them sends a few rows. One
    # document of the kind that holds the smallest id passes the last filter.
    kinds = marked.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min("place").alias("place"))
    first = F.min(F.struct("place", *kind))
    texts = kinds.groupBy("digest").agg(
        first.alias("first"), F.collect_list(F.struct(*kind, "n")).alias("kinds"))
    is_first = lambda k: F.struct(*[k[c] for c in kind]) == F.struct(*[F.col(f"first.{c}") for c in kind])
    copy = 1 << FILTERS.index("E")
    rows = F.concat(
        F.array(F.struct(*[F.col(f"first.{c}").alias(c) for c in kind], F.lit(1).cast("long").alias("n"))),
        F.transform("kinds", lambda k: F.struct(
            k["part"].alias("part"), (k["failed"] + copy).alias("failed"), k["good"].alias("good"),
            k["toxic"].alias("toxic"), (k["n"] - is_first(k).cast("long")).alias("n"))))
    row = texts.select(F.explode(rows).alias("r")).select("r.*")
    return row.groupBy("part", "failed").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                             F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit(sets: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, in each part: see :func:`failure_sets`.

    ``shapley`` is the filter's removals over all orders: it removes a document in those where it comes
    first among the filters that the document fails.
    """
    every = range(1 << len(FILTERS))
    per_set = lambda c: F.array(*[F.sum(F.when(F.col("failed") == s, F.col(c)).otherwise(0)) for s in every])
    parts = sets.groupBy("part").agg(*[per_set(c).alias(c) for c in ("n", "good", "toxic")])
    orders = " ".join(map("".join, itertools.permutations(FILTERS)))
    bit = lambda letter: F.expr(f"shiftleft(1, instr('{FILTERS}', {letter}) - 1)")
    steps = (parts.withColumn("filter_order", F.explode(F.split(F.lit(orders), " ")))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("own", bit("substring(filter_order, step, 1)"))
             .withColumn("before", sum((F.when(F.instr(F.substring("filter_order", 1, F.col("step") - 1), x) > 0, 1 << i)
                                        .otherwise(0) for i, x in enumerate(FILTERS)), F.lit(0))))
    own = lambda s: s.bitwiseAND(F.col("own")) > 0
    gone = lambda s: s.bitwiseAND(F.col("before")) > 0

    def total(column: str, chosen: Callable[[Column], Column], times: Column | None = None) -> Column:
        """The documents of the chosen sets."""
        counted = F.transform(column, lambda n, s: F.when(chosen(s), n * (1 if times is None else F.get(times, s)))
                              .otherwise(0))
        return F.aggregate(counted, F.lit(0).cast("long"), lambda a, n: a + n)

    removed = lambda s: own(s) & ~gone(s)
    n_orders = math.factorial(len(FILTERS))
    leads = F.array(*[F.lit(n_orders // max(1, s.bit_count())) for s in every])
    return steps.select(
        "part", "filter_order", F.col("step").cast("int").alias("step"),
        total("n", lambda s: ~own(s) & ~gone(s)).alias("kept"), total("n", removed).alias("removed"),
        total("n", lambda s: own(s) & gone(s)).alias("redundant"),
        total("n", lambda s: s == F.col("own")).alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"),
        total("n", own, leads).alias("shapley"))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents, in each language."""
    docs, labels = (spark.read.parquet(table_path(root, t)) for t in ("documents", "labels"))
    return audit(failure_sets(text_facts(docs), labels))
