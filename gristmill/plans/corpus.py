"""Corpus jobs: tokens, term frequencies, the inverted index and TF-IDF.

Table queries take a folder of tables holding ``corpus_files.parquet`` (path, body,
modified); each row is one file, and the document is its base name. Directory jobs take a
folder of text files instead, read line by line and tagged with the file's base name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.operators import sketches, text
from gristmill.operators.ranking import rank_rows
from gristmill.session import work_path
from gristmill.sinks.reports import stage, stage_shared, write_lines, write_parquet
from gristmill.sources.tables import read_named
from gristmill.sources.text import corpus_size, read_corpus, read_index_report

DEFAULT_LOOKUP_TERMS = ("ka", "lo")


def corpus_documents(spark: SparkSession, root: str) -> DataFrame:
    return text.documents(read_named(spark, root, "corpus_files"))


def _tf(spark: SparkSession, root: str) -> DataFrame:
    return text.term_frequencies(text.tokenize(corpus_documents(spark, root)))


# ---------------------------------------------------------------- directory jobs

def _dir_tf(spark: SparkSession, corpus_dir: str) -> DataFrame:
    lines = read_corpus(spark, corpus_dir)
    tokens = lines.select("doc", F.explode(text.token_array(F.col("text"))).alias("term"))
    return text.term_frequencies(tokens)


def inverted_index_job(spark: SparkSession, corpus_dir: str, output_path: str) -> DataFrame:
    """Write ``[term]<TAB>avg, doc:tf; ...`` lines for a folder of text files."""
    index = text.inverted_index(_dir_tf(spark, corpus_dir))
    write_lines(index, output_path, text.index_line(index))
    return index


def sorted_terms_job(spark: SparkSession, index_path: str, output_path: str) -> DataFrame:
    """Read an index report back, rank terms by mean frequency ascending then term, and
    write ``[term]<TAB>avg`` lines in rank order, the mean in shortest float form."""
    terms = read_index_report(spark, index_path)
    ranked = rank_rows(terms, [F.asc("avg_freq"), F.asc("term")]).select("rank", "term", "avg_freq")
    line = F.concat(F.lit("["), F.col("term"), F.lit("]\t"),
                    F.col("avg_freq").cast("float").cast("string"))
    write_lines(ranked, output_path, line)
    return ranked


def tfidf_job(spark: SparkSession, corpus_dir: str, output_path: str) -> DataFrame:
    """Write ``doc, term, tf-idf<TAB>`` lines for a folder of text files; N counts every
    file, empty ones included, and no marker file."""
    tf = _dir_tf(spark, corpus_dir)
    scores = text.tf_idf(tf, text.inverse_document_frequency(tf, corpus_size(spark, corpus_dir)))
    write_lines(scores, output_path, text.tfidf_line(scores))
    return scores


# ---------------------------------------------------------------- table queries

def corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(corpus_documents(spark, root))


def corpus_document_count(spark: SparkSession, root: str) -> DataFrame:
    return text.document_count(corpus_documents(spark, root))


def term_document_counts(spark: SparkSession, root: str) -> DataFrame:
    return _tf(spark, root)


def inverted_index_report(spark: SparkSession, root: str) -> DataFrame:
    """The inverted index, also written as index text under the work folder."""
    out = work_path(spark, "inverted_index_report")
    index = stage(text.inverted_index(_tf(spark, root)), f"{out}/table")
    write_lines(index, f"{out}/text", text.index_line(index))
    return index


def sorted_terms_report(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "sorted_terms_report")
    index = text.inverted_index(_tf(spark, root))
    write_lines(index, f"{out}/index", text.index_line(index))
    return sorted_terms_job(spark, f"{out}/index", f"{out}/sorted")


def term_idf(spark: SparkSession, root: str) -> DataFrame:
    docs = corpus_documents(spark, root)
    tf = text.term_frequencies(text.tokenize(docs))
    return text.inverse_document_frequency(tf, text.document_count(docs))


def _tfidf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF per (doc, term). The (term, doc, tf) table feeds both sides of the join, so it
    is staged once instead of tokenizing the corpus twice."""
    docs = corpus_documents(spark, root)
    tf = stage_shared(text.term_frequencies(text.tokenize(docs)), "term_frequencies")
    return text.tf_idf(tf, text.inverse_document_frequency(tf, text.document_count(docs)))


def tfidf_scores_job(spark: SparkSession, root: str, output_path: str) -> DataFrame:
    """Write the TF-IDF table as Parquet; fails if ``output_path`` exists."""
    return stage(_tfidf(spark, root), output_path)


def tfidf_scores(spark: SparkSession, root: str) -> DataFrame:
    return tfidf_scores_job(spark, root, work_path(spark, "tfidf_scores"))


def tfidf_report(spark: SparkSession, root: str) -> DataFrame:
    """TF and IDF per (doc, term), also written as the TF and IDF text report."""
    out = work_path(spark, "tfidf_report")
    scores = stage(_tfidf(spark, root).drop("tfidf"), f"{out}/table")
    write_lines(scores, f"{out}/text", text.tfidf_line(scores))
    return scores


def top_terms_per_document(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return text.top_terms_per_document(_tfidf(spark, root), n)


def document_lengths(spark: SparkSession, root: str) -> DataFrame:
    return text.document_lengths(corpus_documents(spark, root))


def frequent_terms(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return text.frequent_terms(_tf(spark, root), n)


def index_lookup(spark: SparkSession, root: str,
                 terms: Sequence[str] = DEFAULT_LOOKUP_TERMS) -> DataFrame:
    return text.index_lookup(corpus_tokens(spark, root), terms)


def approx_frequent_terms(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    tokens = corpus_tokens(spark, root).select("term")
    return sketches.heavy_hitters(tokens, "term", n, tracked=32_768)


#: Folders that the long index is cut into by a hash of the term.
INDEX_PARTS = 64


def _index_part(term):
    return F.pmod(F.xxhash64(term), F.lit(INDEX_PARTS)).cast("int")


def write_postings(tf: DataFrame, path: str) -> None:
    """Store the index as one row per (term, doc), all rows of a term in one folder."""
    part = _index_part(F.col("term"))
    tf.select("term", "doc", "tf", part.alias("part")).repartition("part").write.partitionBy("part").parquet(path)


def find_postings(spark: SparkSession, path: str, terms: Sequence[str]) -> DataFrame:
    """The rows of some terms in an index that :func:`write_postings` stored. Only the folders
    that may hold them are read."""
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in terms])).alias("t"))
    parts = [r[0] for r in wanted.select(_index_part(F.col("t"))).distinct().collect()]
    return (spark.read.parquet(path).where(F.col("part").isin(parts) & F.col("term").isin(*terms))
            .select("term", "doc", "tf"))


def term_postings_long_form(spark: SparkSession, root: str) -> DataFrame:
    """The stored index in long form, read back."""
    path = work_path(spark, "term_postings_long_form")
    write_postings(_tf(spark, root), path)
    return spark.read.parquet(path).select("term", "doc", "tf")


DEFAULT_PHRASES = ("ho tra wo", "jé mü", "café")


def ranked_document_search(spark: SparkSession, root: str,
                           phrases: Sequence[str] = DEFAULT_PHRASES) -> DataFrame:
    """The ten best documents for each search phrase."""
    return text.ranked_search(corpus_documents(spark, root), phrases)


#: Files' worth of blocks that each folder of the position index is written in, so that a term found
#: everywhere is not written by one task.
POSITION_BLOCKS = 16


def write_positions(positions: DataFrame, path: str) -> None:
    """Store the index of term positions, all rows of a term in one folder, sorted by term."""
    block = F.pmod(F.xxhash64("path"), F.lit(POSITION_BLOCKS))
    (positions.withColumn("part", _index_part(F.col("term"))).repartition("part", block)
     .sortWithinPartitions("part", "term").write.partitionBy("part").parquet(path))


def phrase_matches(spark: SparkSession, path: str, phrases: Sequence[str]) -> DataFrame:
    """The documents that hold each phrase, from an index that :func:`write_positions` stored. Only the
    folders that may hold the phrases' terms are read."""
    terms = text.phrase_terms(spark, phrases)
    # The caller's phrases, so the lists are short.
    wanted = terms.select("term", _index_part(F.col("term"))).distinct().collect()
    index = spark.read.parquet(path).where(F.col("part").isin([r[1] for r in wanted])
                                           & F.col("term").isin([r[0] for r in wanted]))
    return text.find_phrases(index, terms)


EXACT_PHRASES = ("ka lo", "ka ka", "jé mü")


def phrase_search(spark: SparkSession, root: str, phrases: Sequence[str] = EXACT_PHRASES) -> DataFrame:
    """The documents that contain exact phrases, from a stored index of term positions."""
    path = work_path(spark, "term_positions")
    write_positions(text.term_positions(read_named(spark, root, "corpus_files")), path)
    return phrase_matches(spark, path, phrases)
