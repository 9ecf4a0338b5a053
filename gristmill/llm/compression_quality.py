"""Text quality from compression: does a text compress better beside good or bad examples?

Two zstandard dictionaries hold labelled texts, one good and one bad: whole texts, and of very long
ones pieces from all over them, up to half a megabyte each. Each text is compressed
with both, in short pieces, so that it gains from the dictionaries and not from its own earlier
text. The difference of the two sizes over their sum tells which examples it resembles, and
their sum over its length tells repetition. A logistic curve of the two, fitted on labelled texts
that are in neither dictionary, gives the probability of the good label.

Rows: nulls and empty texts have no difference and get the score of that; repeated rows are
scored each; columns other than the id and the text are ignored, whatever their names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.sources.tables import table_path

#: Labelled texts of each class that the fit reads, chosen by a hash of their id.
SAMPLE_ROWS = 1500
#: Bytes of labelled text in each dictionary, at most.
DICTIONARY_BYTES = 512 << 10
#: Texts that a dictionary has room for, however long they are.
LEAST_TEXTS = 16
LEVEL = 3
#: Size of the compressor's search tables, as a power of two: one entry for each dictionary byte and more.
SEARCH_BITS = 20
#: Bytes compressed at a time.
PIECE = 512
#: Every fifth document, by a hash of its id, is held out from the fit.
FOLDS = 5


class Model(NamedTuple):
    good: bytes
    bad: bytes
    #: Of the difference, of the compressed share, and the intercept.
    weights: tuple[float, float, float]


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the fold that no fit reads."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % FOLDS == 0


def _examples(texts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """The texts in their order, as many as fit into ``size`` bytes.

    A text that would leave no room for others gives pieces spread evenly from its start to its end.
    """
    most = size // min(len(texts), LEAST_TEXTS) - 1
    out, room = [], size
    for text in texts:
        if len(text) > most:
            n = max(2, most // PIECE)
            starts = np.linspace(0, len(text) - most // n, n).astype(int)
            text = b"".join(text[i:i + most // n] for i in starts)
        room -= len(text) + 1
        if room < 0:
            break
        out.append(text)
    return b"\n".join(out)


def _compressors(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in (good, bad):
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        how = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, dict_size=len(content), hash_log=SEARCH_BITS, chain_log=SEARCH_BITS, write_content_size=False)
        known.precompute_compress(compression_params=how)
        out.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))
    return out


def _features(text, compressors: list[zstandard.ZstdCompressor]) -> tuple[float, float]:
    """The size difference over the sizes' sum, and the mean size over the text's; 0 and 1 for
    an empty text."""
    if not len(text):
        return 0.0, 1.0
    text = memoryview(text)
    good, bad = (sum(len(c.compress(text[i:i + PIECE])) for i in range(0, len(text), PIECE))
                 for c in compressors)
    return (bad - good) / (bad + good), (bad + good) / (2 * len(text))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the columns and the intercept by Newton's method, with a weak pull to zero."""
    middle, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1
    design = np.column_stack([(x - middle) / spread, np.ones(len(x))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 1e-1 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-1 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    plain = weights[:-1] / spread
    return np.append(plain, weights[-1] - plain @ middle)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` texts of each class; ``docs`` has (id, text), ``labels``
    has (id, label), the label being 0 or 1.

    The sample is drawn from the labels, so only its texts leave the scan. Half of each class
    is for its dictionary, the other half calibrates the score. The curve's intercept is set for
    the classes' true shares, not those of the sample.
    """
    usable = labels.where(F.col("label").isin(0, 1)).select("id", "label", F.xxhash64(
        F.col("id").cast("string")).alias("order"))
    shares = {r.label: r.n for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    first = lambda label: usable.where(F.col("label") == label).orderBy("order", "id").limit(sample_rows)
    # At most twice sample_rows ids, whatever the size of the tables.
    chosen = F.broadcast(first(0).union(first(1)))
    rows = (docs.select("id", "text").where(F.col("text").isNotNull()).join(chosen, "id")
            .select("label", "order", "text").collect())
    texts = {label: [r.text.encode() for r in sorted(rows, key=lambda r: (r.order, r.text)) if r.label == label]
             for label in (0, 1)}
    if not texts[0] or not texts[1]:
        return Model(b"", b"", (0.0, 0.0, 0.0))
    contents = {label: _examples(found[::2]) for label, found in texts.items()}
    compressors = _compressors(contents[1], contents[0])
    rest = {label: found[1::2] or found for label, found in texts.items()}
    x = np.array([_features(t, compressors) for label in (0, 1) for t in rest[label]])
    y = np.repeat([0.0, 1.0], [len(rest[0]), len(rest[1])])
    weights = _logistic(x, y)
    weights[-1] += math.log(shares[1] / shares[0]) - math.log(len(rest[1]) / len(rest[0]))
    return Model(contents[1], contents[0], tuple(weights.tolist()))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """The probability of the good label for each text: columns (id, score)."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad, weights = shared.value
        compressors = _compressors(good, bad) if good else None
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            x = np.array([_features(t.as_buffer() if t.is_valid else b"", compressors)
                          if compressors else (0.0, 1.0) for t in texts], dtype=float)
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:2] + weights[2], -700, 700)))
            yield pa.record_batch([batch.column("id"), pa.array(p)], names=["id", "score"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of four folds in five."""
    docs = spark.read.parquet(table_path(root, "documents"))
    labels = spark.read.parquet(table_path(root, "labels"))
    known = labels.where(~held_out()).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    model = fit(docs.select(F.col("doc_id").alias("id"), "text"), known)
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
