"""Language identification that weighs the text with what surrounds it.

Four kinds of evidence are multiplied as in Bayes' rule:

* the text, under a byte-trigram model of each declared language, however rare. The models are
  counted over all documents, each under its declared language, so a few wrong declarations do
  not matter. A language with little text leans on the whole corpus, and no text vouches for itself;
* the language that the document's markup declares;
* the address suffix (``.de``), through the languages found under it;
* the host, through the languages of its other documents.

The suffix prior leans on the whole corpus and the host prior on the suffix, the more so the
fewer documents they have. If random letters explain a text better than every model does, no model
covers it and its language is unknown (null). It is still kept, for its language may be one that no
document declares. A document is rejected only if it has no letters, or if no model covers it and
its letters are also spread as no language spreads them.

Rows: nulls and empty texts have no letters and are rejected; a null host or declaration gives
no evidence; repeated rows are judged each; columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm.staging import staged
from gristmill.llm.textarrays import FOLDED, blocks, utf8_bytes
from gristmill.sources.tables import table_path

GRAM_BITS = 14
#: Trigrams' worth of weight that a language's model gives to the whole corpus.
SHARED_GRAMS = 2000.0
#: Letters after which more text adds no confidence, for trigrams are not independent.
ENOUGH = 200.0
#: Trust in a declaration.
DECLARED_RIGHT = 0.9
#: Documents' worth of weight that a prior gives to the level above it.
PARENT_WEIGHT = 20.0
#: Nats by which random letters must explain a text better than a model that does not cover it.
NOISE_MARGIN = 10.0
#: Nats of evidence that the declaration and the priors cannot make up for, whatever they say.
PRIOR_REACH = 80.0
#: The chance that two letters a-z of a text are equal: 0.038 for random ones, 0.17 for hexadecimal
#: digits, and between these bounds for languages.
LETTER_MATCHES = (0.048, 0.16)


class Languages(NamedTuple):
    codes: list[str]
    #: How often each language (row) has each hashed trigram (column).
    counts: np.ndarray


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams that hold a letter, and the trigram offsets of the rows."""
    data, offsets = utf8_bytes(texts)
    letters = FOLDED[data].astype(np.uint32)
    letters[(letters >= 0x30) & (letters <= 0x39)] = 0
    if len(letters) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    codes = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
    codes = (codes + letters[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - GRAM_BITS)
    usable = (letters[:-2] | letters[1:-1] | letters[2:]) != 0
    edges = offsets[1:-1]
    for k in (1, 2):
        usable[edges[(edges >= k) & (edges - k < len(usable))] - k] = False
    kept = np.concatenate([[0], np.cumsum(usable)])
    return codes[usable], kept[np.minimum(offsets, len(usable))]


def declared_code(col: Column) -> Column:
    """``en`` for ``en``, ``EN-gb`` and ``en_US``; null for an empty declaration."""
    code = F.lower(F.regexp_extract(col.cast("string"), r"^\s*([A-Za-z]{2,3})(?![A-Za-z])", 1))
    return F.when(code != "", code)


def learn(docs: DataFrame) -> Languages:
    """Trigram counts of every declared language, from all rows of (text, declared)."""
    # Codes have two or three letters, so they are few.
    codes = sorted(r.declared for r in docs.select("declared").distinct().collect() if r.declared)
    place = {code: i for i, code in enumerate(codes)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for block in blocks(batches):
            grams, offsets = _trigrams(block.column("text"))
            rows = np.array([place.get(c, -1) for c in block.column("declared").to_pylist()])
            owner = np.repeat(rows, np.diff(offsets))
            for i in set(rows[rows >= 0].tolist()):
                n = np.bincount(grams[owner == i], minlength=1 << GRAM_BITS)
                found[i] = found[i] + n if i in found else n
        for i, n in found.items():
            gram = np.flatnonzero(n)
            yield pa.record_batch([pa.array(np.full(len(gram), i, dtype=np.int32)),
                                   pa.array(gram.astype(np.int32)), pa.array(n[gram])],
                                  names=["language", "gram", "n"])

    counts = np.zeros((len(codes), 1 << GRAM_BITS), dtype=np.float32)
    if codes:
        rows = (docs.select("text", "declared").mapInArrow(run, "language int, gram int, n long")
                .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow())
        counts[rows["language"].to_numpy(), rows["gram"].to_numpy()] = rows["n"].to_numpy()
    return Languages(codes, counts)


class _Scorer:
    """Log-likelihoods of texts under each language, less that of random letters."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.totals = counts.sum(axis=1, dtype=np.float64)
        self.corpus = counts.sum(axis=0, dtype=np.float64)
        self.table = np.stack([self._scores(row, total, self.corpus, self.totals.sum()).astype(np.float32)
                               for row, total in zip(counts, self.totals)])

    @staticmethod
    def _scores(n, total, corpus, corpus_total) -> np.ndarray:
        shared = (corpus + 0.5) / (corpus_total + (1 << GRAM_BITS) / 2)
        return np.log((n + SHARED_GRAMS * shared) / (total + SHARED_GRAMS)) + GRAM_BITS * np.log(2)

    def __call__(self, grams: np.ndarray, offsets: np.ndarray, declared: np.ndarray) -> np.ndarray:
        """One row per text and one column per language; ``declared`` has each text's column or -1."""
        sizes = np.diff(offsets)
        sums = np.zeros((len(sizes), len(self.table)))
        held = np.flatnonzero(sizes)
        if len(held):
            for i, row in enumerate(self.table):
                sums[held, i] = np.add.reduceat(row[grams], offsets[held], dtype=np.float64)
        # A text that is a large part of its language must not be judged by its own trigrams.
        large = np.flatnonzero((declared >= 0) & (sizes > 0) & (sizes * (1 << GRAM_BITS) > self.totals[declared]))
        for r in large:
            i = declared[r]
            own, n = np.unique(grams[offsets[r]:offsets[r + 1]], return_counts=True)
            sums[r, i] = n @ self._scores(self.counts[i, own] - n, self.totals[i] - sizes[r],
                                          self.corpus[own] - n, self.totals.sum() - sizes[r])
        return sums


def _like_no_language(text: np.ndarray) -> bool:
    """Whether a text, as bytes, is mostly in the letters a-z and they are spread as in no language."""
    counts = np.bincount(FOLDED[text], minlength=256)
    latin, n = counts[ord("a"):ord("z") + 1], counts[ord("a"):ord("z") + 1].sum()
    if n < 2 or counts[128:].sum() > n:
        return False
    matches = (latin * (latin - 1)).sum() / (n * (n - 1))
    return not LETTER_MATCHES[0] < matches < LETTER_MATCHES[1]


def text_scores(docs: DataFrame, model: Languages) -> DataFrame:
    """What each text says about its language, and whether it is ``covered`` by a model and ``kept``.

    ``languages`` are the indices of those that the priors can still choose, with the text's
    ``evidence`` for each and their ``shares`` by the text alone.
    """
    # A plain tuple, so that executors need no copy of the package.
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = shared.value
        place = {code: i for i, code in enumerate(codes)}
        scorer = _Scorer(counts)
        for block in blocks(batches):
            texts = block.column("text")
            grams, offsets = _trigrams(texts)
            n_grams = np.diff(offsets)
            declared = np.array([place.get(c, -1) for c in block.column("declared").to_pylist()])
            scores = scorer(grams, offsets, declared)
            covered = scores.max(axis=1) > -NOISE_MARGIN
            kept = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False).copy()
            data, ends = utf8_bytes(texts)
            for r in np.flatnonzero(kept & ~covered):
                kept[r] = not _like_no_language(data[ends[r]:ends[r + 1]])

            evidence = scores / (1 + n_grams / ENOUGH)[:, None]
            evidence -= evidence.max(axis=1, keepdims=True)
            near = evidence > -PRIOR_REACH
            shares = np.exp(evidence) * near
            shares /= shares.sum(axis=1, keepdims=True)
            starts = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(starts, pa.array(x)) for x in
                     (np.nonzero(near)[1].astype(np.int32), evidence[near], shares[near])]
            yield pa.record_batch([block.column("id"), block.column("declared"), block.column("host"),
                                   pa.array(kept), pa.array(covered), pa.array(covered & (n_grams > 0)), *lists],
                                  names=["id", "declared", "host", "kept", "covered", "votes",
                                         "languages", "evidence", "shares"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, declared string, host string, kept boolean, covered boolean, "
                                "votes boolean, languages array<int>, evidence array<double>, shares array<double>")


def _level(scored: DataFrame, key: str) -> DataFrame:
    """Documents of each language (a map) and of all languages, by ``key``."""
    return (scored.where(F.col("votes") & F.col(key).isNotNull())
            .select(key, F.explode(F.arrays_zip("languages", "shares")).alias("x"))
            .groupBy(key, F.col("x.languages").alias("language")).agg(F.sum("x.shares").alias("n"))
            .groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("language", "n"))).alias(f"by_{key}"),
                              F.sum("n").alias(f"n_{key}")))


def identify(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             declared_col: str | None = "lang", host_col: str | None = "source") -> DataFrame:
    """The language of each document: columns (id, language, confidence, declared, kept).

    The language is null where it is unknown.
    """
    def chosen(name: str | None) -> Column:
        return F.col(name).cast("string") if name else F.lit(None).cast("string")

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         declared_code(chosen(declared_col)).alias("declared"),
                         F.lower(chosen(host_col)).alias("host"))
    model = learn(source)
    if not model.codes:
        return source.select(F.col("id").alias(id_col), F.lit(None).cast("string").alias("language"),
                             F.lit(0.0).alias("confidence"), "declared",
                             F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("kept"))
    scored = staged(text_scores(source, model).withColumn(
        "suffix", F.nullif(F.regexp_extract("host", r"\.([a-z]+)$", 1), F.lit(""))), "language-scores")
    everywhere = _level(scored.withColumn("corpus", F.lit(0)), "corpus").first()
    found, n = (everywhere["by_corpus"], everywhere["n_corpus"]) if everywhere else ({}, 0.0)
    size = len(model.codes)
    codes = F.array(*[F.lit(c) for c in model.codes])
    corpus = F.array(*[F.lit((found.get(i, 0.0) + 1.0) / (n + size)) for i in range(size)])
    vote = F.col("votes").cast("double")

    def mixed(key: str, x: Column, parent: Column) -> Column:
        """The share of a language at a level, leaning on its parent's."""
        # A document does not vote for itself.
        less = lambda total, own: F.greatest(F.coalesce(total, F.lit(0.0)) - own, F.lit(0.0))
        return ((less(F.try_element_at(f"by_{key}", x["languages"]), x["shares"] * vote) + PARENT_WEIGHT * parent)
                / (less(F.col(f"n_{key}"), vote) + PARENT_WEIGHT))

    def fused(x: Column) -> Column:
        code = F.get(codes, x["languages"])
        said = F.when(code == F.col("declared"), float(np.log(DECLARED_RIGHT))).when(
            F.col("declared").isNotNull(), float(np.log((1 - DECLARED_RIGHT) / max(1, size - 1)))).otherwise(0.0)
        prior = mixed("host", x, mixed("suffix", x, F.get(corpus, x["languages"])))
        return F.struct((x["evidence"] + F.log(prior) + said).alias("weight"), code.alias("code"))

    joined = (scored.join(_level(scored, "suffix"), "suffix", "left").join(_level(scored, "host"), "host", "left")
              .withColumn("fused", F.transform(F.arrays_zip("languages", "evidence", "shares"), fused))
              .withColumn("best", F.array_max("fused")))
    total = F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x["weight"] - F.col("best.weight")))
    return joined.select(
        F.col("id").alias(id_col), F.when(F.col("covered"), F.col("best.code")).alias("language"),
        F.when(F.col("covered"), 1 / total).otherwise(0.0).alias("confidence"), "declared", "kept")


def without_noise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  declared_col: str | None = "lang", host_col: str | None = "source") -> DataFrame:
    """The rows whose text is in a language, with all their columns.

    Rows are told apart by id and text, so an id that also stands for noise keeps its other texts.
    """
    row = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text"))
    judged = identify(docs.select(row.alias("_row"), text_col, *filter(None, (declared_col, host_col))),
                      "_row", text_col, declared_col, host_col)
    rejected = staged(judged.where("not kept").select(F.col("_row").alias("_rejected")).distinct(), "rejected")
    return docs.join(rejected, row.eqNullSafe(rejected["_rejected"]), "left_anti")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, and whether its text is in a language at all."""
    return identify(spark.read.parquet(table_path(root, "documents")))
