"""Rule-based text quality, with lines that repeat across the documents of a host.

Menus, licence notes and other boilerplate recur on many documents of one host. Each line is
normalised (lower case, words only) and hashed; the documents holding it are counted per host;
lines that more than a share of the host's documents hold are removed from the text, and a document
left with too little of its text is rejected. Two rules on the single document come first: too few
words, or too many repeated phrases.

Near copies of one text look like documents made of boilerplate. So that they do not all go, a line
found almost only in documents that have little else stays in the first of them. Lines without
letters or digits, such as rules and closing brackets, are never boilerplate.

Rows: nulls and empty texts have no words and fail the first rule; a null host is a host of its
own; repeated rows are judged each, and copies count as one document; columns other than the id,
text and host are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.staging import staged
from gristmill.llm.textarrays import Words, blocks, line_hashes, mix, ngrams, span_hashes, utf8_bytes
from gristmill.sources.tables import table_path

#: Characters that fill lists, tables and markup rather than prose.
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MIN_WORDS = 50
#: Share of words that may lie in three-word phrases found twice or more in the text.
MAX_REPEATED = 0.5
#: Share of a host's different documents that may hold a line before it counts as boilerplate.
LINE_SHARE = 0.05
#: Documents that may hold a line on any host, however small.
LINE_LIMIT = 10
#: Share of its words that a document must keep once boilerplate lines are gone.
MIN_LEFT = 0.2

COLUMNS = ("id {kind}, host string, text string, n_words long, word_chars long, n_symbols long, "
           "n_dup_lines long, n_repeat_words long, line_hash array<long>, line_words array<int>, "
           "line_no array<int>")


def _per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
    several, later = same.copy(), np.zeros(len(keys), dtype=bool)
    several[:-1] |= same[1:]
    again = np.zeros(len(keys), dtype=bool)
    again[order], later[order] = several, same
    return again, later


def measure_block(texts: pa.Array) -> dict[str, object]:
    """The counts of every text in a block, and the hash, size and number of its lines with words."""
    data, offsets = utf8_bytes(texts)
    n = len(texts)
    words = Words(data, offsets, folded=False)
    sums = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = _per_row(sums[words.ends] - sums[words.starts], words.offsets)

    grams, gram_offsets = ngrams(words, 3)
    gram_rows = np.repeat(np.arange(n), np.diff(gram_offsets))
    full = words.counts[gram_rows] >= 3
    grams, gram_rows = grams[full], gram_rows[full]
    first_word = (np.arange(len(full)) - gram_offsets[:-1].repeat(np.diff(gram_offsets))
                  + words.offsets[:-1].repeat(np.diff(gram_offsets)))[full]
    again, _ = _repeated(mix(grams + gram_rows.astype(np.uint64)))
    covered = np.zeros(len(words.starts) + 2, dtype=bool)
    for k in range(3):
        covered[first_word[again] + k] = True

    # A line starts at the start of a text and after every line feed.
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    stops = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    n_lines = 1 + _per_row(data == 0x0A, offsets)
    line_rows = np.repeat(np.arange(n), n_lines)
    numbers = np.arange(len(line_rows)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
    low, high = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, stops)
    held = high > low
    starts, ends, line_rows, size = starts[held], stops[held], line_rows[held], (high - low)[held]
    numbers = numbers[held]
    _, later = _repeated(mix(line_hashes(data, starts, ends) + line_rows.astype(np.uint64)))

    folded = Words(data, offsets, folded=True)
    line_offsets = np.searchsorted(line_rows, np.arange(n + 1))
    worded = np.searchsorted(folded.starts, ends) > np.searchsorted(folded.starts, starts)
    normal = line_hashes_of_words(folded, starts[worded], ends[worded])
    worded_offsets = np.searchsorted(line_rows[worded], np.arange(n + 1)).astype(np.int32)
    return {"n_words": words.counts, "word_chars": chars,
            "n_symbols": _per_row(SYMBOLS[data], offsets),
            "n_dup_lines": _per_row(later, line_offsets),
            "n_repeat_words": _per_row(covered[:len(words.starts)], words.offsets),
            "line_hash": pa.ListArray.from_arrays(worded_offsets, pa.array(normal.view(np.int64))),
            "line_words": pa.ListArray.from_arrays(worded_offsets, pa.array(size[worded].astype(np.int32))),
            "line_no": pa.ListArray.from_arrays(worded_offsets, pa.array(numbers[worded].astype(np.int32)))}


def line_hashes_of_words(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the sequence of words in each line."""
    return span_hashes(words.hashes, np.searchsorted(words.starts, starts),
                       np.searchsorted(words.starts, ends))


def measure(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per document with its counts and the hashes and sizes of its lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = measure_block(block.column("text"))
            yield pa.record_batch([block.column("id"), block.column("host"), block.column("text"),
                                   *(pa.array(v) if isinstance(v, np.ndarray) else v
                                     for v in found.values())], names=["id", "host", "text", *found])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                         F.col(host_col).cast("string").alias("host"))
    return source.mapInArrow(run, COLUMNS.format(kind=source.schema["id"].dataType.simpleString()))


def _boilerplate(measured: DataFrame, line_share: float, line_limit: int, min_left: float) -> DataFrame:
    """The lines to remove: columns (row_id, n_boilerplate_words, line_nos)."""
    # Copies of one text are one document here, or the only version of a popular text would go.
    different = measured.groupBy("host", "copy").agg(F.first("line_hash").alias("line_hash"))
    sizes = different.groupBy("host").agg((F.count("*") * line_share).alias("share"))
    common = (different.select("host", F.explode(F.array_distinct("line_hash")).alias("hash"))
              .groupBy("host", "hash").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") > line_limit))
    common = (common.alias("c").join(sizes.alias("s"), F.col("c.host").eqNullSafe(F.col("s.host")))
              .select("c.host", "hash", "n_docs", F.greatest("share", F.lit(float(line_limit))).alias("most"))
              .where(F.col("n_docs") > F.col("most")))
    lines = measured.select("row_id", "id", "host", "copy", "base_failed", "n_words", F.explode(
        F.arrays_zip("line_hash", "line_words", "line_no")).alias("line"))
    # One row per document that holds common lines.
    marked = staged(
        lines.alias("l").join(common.alias("c"), F.col("l.host").eqNullSafe(F.col("c.host"))
                              & (F.col("l.line.line_hash") == F.col("c.hash")))
        .groupBy("row_id").agg(
            *[F.first(f"l.{c}").alias(c) for c in ("id", "host", "copy", "base_failed", "n_words")],
            F.sum("line.line_words").alias("lost"),
            F.collect_list(F.struct("hash", "most", F.col("line.line_words").alias("words"),
                                    F.col("line.line_no").alias("no"))).alias("lines"))
        .withColumn("depleted", F.col("n_words") - F.col("lost") < min_left * F.col("n_words")), "common-lines")

    held = marked.select("row_id", "id", "host", "copy", "base_failed", "depleted", F.explode("lines").alias("line"))
    spared = (held.groupBy("host", "line.hash", "copy")
              .agg(F.max("line.most").alias("most"), F.min("depleted").alias("depleted"),
                   F.min(F.struct("base_failed", "id", "row_id")).alias("first"))
              .groupBy("host", "hash")
              .agg(F.max("most").alias("most"), F.count_if(~F.col("depleted")).alias("others"),
                   F.min("first").alias("first"))
              # All documents with little else count as one.
              .where(F.col("others") + 1 <= F.col("most"))
              .groupBy(F.col("first.row_id").alias("row_id")).agg(F.collect_set("hash").alias("spared")))
    gone = F.filter("lines", lambda x: F.col("spared").isNull() | ~F.array_contains("spared", x["hash"]))
    return (marked.select("row_id", "lines").join(spared, "row_id", "left").withColumn("gone", gone)
            .select("row_id", F.aggregate("gone", F.lit(0).cast("long"), lambda n, x: n + x["words"])
                    .alias("n_boilerplate_words"), F.col("gone.no").alias("line_nos")))


def _without_lines(text: Column, numbers: Column) -> Column:
    """The text without the lines of these numbers, the first being 0."""
    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # As the only item of an array, the split text is made once and not for every line.
    return F.transform(F.array(F.split(text, "\n", -1)), rest)[0]


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source", line_limit: int = LINE_LIMIT,
          min_left: float = MIN_LEFT, line_share: float = LINE_SHARE) -> DataFrame:
    """Judge each document: its counts, ``n_boilerplate_words`` (words in the lines removed),
    ``base_failed``, ``kept``, and its text without those lines."""
    failed = ((F.col("n_words") < MIN_WORDS)
              | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    measured = staged(measure(docs, id_col, text_col, host_col)
                      .withColumns({"row_id": F.monotonically_increasing_id(), "base_failed": failed,
                                    "copy": F.xxhash64("line_hash")}), "line-measures")
    left = F.col("n_words") - F.col("n_boilerplate_words")
    return (measured.drop("line_hash", "line_words", "line_no", "host", "copy")
            .join(_boilerplate(measured, line_share, line_limit, min_left), "row_id", "left").drop("row_id")
            .fillna(0, ["n_boilerplate_words"])
            .withColumn("kept", ~F.col("base_failed") & (left >= min_left * F.col("n_words")))
            .withColumn("text", F.when(F.size("line_nos") > 0, _without_lines(F.col("text"), F.col("line_nos")))
                        .otherwise(F.col("text")))
            .drop("line_nos").withColumnsRenamed({"id": id_col, "text": text_col}))


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, the counts behind each verdict, and the texts without
    boilerplate."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept", "n_boilerplate_words", "text")
