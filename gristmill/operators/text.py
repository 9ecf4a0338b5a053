"""Corpus operators: tokens, term frequencies, the inverted index, IDF and TF-IDF.

Tokens are maximal runs of characters other than space, tab, line feed, carriage return and
form feed; everything else, vertical tab and no-break spaces included, stays inside a token.
Tokens keep case, punctuation and Unicode form.

The long (term, doc, tf) table is the scalable form of the index: it is partitioned by its
key and joins to per-term tables with adaptive skew handling. The nested ``postings`` array
of :func:`inverted_index` is a report format and holds a term's whole posting list in one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.operators.ranking import top_n, top_n_per_group
from gristmill.sinks.reports import stage_shared

#: A token: a maximal run of characters other than space, \t, \n, \r and \f.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def token_array(text: Column) -> Column:
    """All tokens of a text, in order, as an array."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def base_name(path: Column) -> Column:
    """The text after the last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def documents(corpus_files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """(doc, body) per document: files whose base name starts with neither ``_`` nor ``.``."""
    name = base_name(F.col(path))
    return (corpus_files.select(name.alias("doc"), F.col(body).alias("body"))
            .where(~F.col("doc").startswith("_") & ~F.col("doc").startswith(".")))


def tokenize(docs: DataFrame, doc: str = "doc", text: str = "body") -> DataFrame:
    """One row per token occurrence: (doc, position, term), position 1-based."""
    exploded = docs.select(F.col(doc).alias("doc"),
                           F.posexplode(token_array(F.col(text))).alias("_pos", "term"))
    return exploded.select("doc", (F.col("_pos") + 1).cast("bigint").alias("position"), "term")


def document_count(docs: DataFrame) -> DataFrame:
    """One row: ``n_docs``, the number of distinct documents, empty ones included."""
    return docs.agg(F.count_distinct("doc").alias("n_docs"))


def document_lengths(docs: DataFrame) -> DataFrame:
    """Tokens and distinct terms per document; files of one name are one document."""
    terms = docs.select("doc", F.explode_outer(token_array(F.col("body"))).alias("term"))
    counts = terms.groupBy("doc", "term").agg(F.count("term").alias("n"))
    return counts.groupBy("doc").agg(F.sum("n").alias("tokens"), F.count("term").alias("distinct_terms"))


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """Raw count of each term in each document: (term, doc, tf)."""
    return tokens.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def half_up_hundredths(total: Column, count: Column) -> Column:
    """``total / count`` rounded half up to hundredths, as an integer number of hundredths.

    Integer arithmetic, so no binary fraction can round the wrong way.
    """
    scaled = F.lit(200) * total + count
    return F.call_function("div", scaled, F.lit(2) * count).cast("bigint")


def inverted_index(tf: DataFrame) -> DataFrame:
    """Per term: total occurrences, documents containing it, mean frequency over those
    documents rounded half up to 2 decimals, and postings ordered by document."""
    per_term = tf.groupBy("term").agg(
        F.sum("tf").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("doc_freq"),
        F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings"))
    hundredths = half_up_hundredths(F.col("total"), F.col("doc_freq"))
    return per_term.select("term", "total", "doc_freq",
                           (hundredths / F.lit(100.0)).alias("avg_freq"), "postings")


def hundredths_text(avg: Column) -> Column:
    """A 2-decimal mean as text with exactly two decimals, e.g. ``1.50``."""
    k = F.round(avg * 100).cast("bigint")
    return F.concat((k / 100).cast("bigint").cast("string"), F.lit("."),
                    F.lpad((k % 100).cast("string"), 2, "0"))


def index_line(index: DataFrame) -> Column:
    """``[term]<TAB>avg, doc:tf; doc:tf`` for a row of :func:`inverted_index`."""
    postings = F.array_join(
        F.transform("postings", lambda p: F.concat(p["doc"], F.lit(":"),
                                                   p["tf"].cast("string"))), "; ")
    return F.concat(F.lit("["), F.col("term"), F.lit("]\t"), hundredths_text(F.col("avg_freq")),
                    F.lit(", "), postings)


def inverse_document_frequency(tf: DataFrame, n_docs: DataFrame) -> DataFrame:
    """``idf = log10(N / (doc_freq + 1))`` per term; ``n_docs`` is a one-row table."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    # One row, so the broadcast is bounded.
    with_n = df.crossJoin(F.broadcast(n_docs.select("n_docs")))
    idf = F.log10(F.col("n_docs").cast("double") / (F.col("doc_freq") + 1))
    return with_n.select("term", "doc_freq", idf.alias("idf"))


def tf_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """(doc, term, tf, idf, tfidf) for every term present in a document.

    A join on ``term``: a term present in most documents is a skewed key on the left side
    only, which adaptive execution splits; the per-term side is broadcast when its measured
    size allows.
    """
    joined = tf.join(idf.select("term", "idf"), "term")
    return joined.select("doc", "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def tfidf_line(scores: DataFrame) -> Column:
    """``doc, term, tf-idf<TAB>``: TF and IDF separated by a dash, then an empty value."""
    return F.concat(F.col("doc"), F.lit(", "), F.col("term"), F.lit(", "),
                    F.col("tf").cast("string"), F.lit("-"), F.col("idf").cast("string"),
                    F.lit("\t"))


def top_terms_per_document(scores: DataFrame, n: int = 5) -> DataFrame:
    ranked = top_n_per_group(scores, ["doc"], [F.desc("tfidf"), F.asc("term")], n)
    return ranked.select("doc", F.col("rank").cast("int").alias("rank"), "term", "tfidf")


def frequent_terms(tf: DataFrame, n: int = 100) -> DataFrame:
    per_term = tf.groupBy("term").agg(F.sum("tf").cast("bigint").alias("total"),
                                      F.count(F.lit(1)).alias("doc_freq"))
    ranked = top_n(per_term, n, [F.desc("total"), F.asc("term")])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "term", "total", "doc_freq")


def index_lookup(tokens: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Documents containing every listed term, with the summed count of those terms."""
    wanted = sorted(set(terms))
    if not wanted:
        return tokens.sparkSession.createDataFrame([], "doc string, hits bigint")
    per_term = (tokens.where(F.col("term").isin(wanted))
                .groupBy("doc", "term").agg(F.count(F.lit(1)).alias("n")))
    per_doc = per_term.groupBy("doc").agg(F.count(F.lit(1)).alias("_terms"),
                                          F.sum("n").cast("bigint").alias("hits"))
    return per_doc.where(F.col("_terms") == len(wanted)).select("doc", "hits")


def ranked_search(docs: DataFrame, phrases: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` best documents per search phrase: (query, rank, doc, score).

    A document's score is the sum of TF-IDF over the phrase's different terms that it holds,
    rounded to 6 decimals; ties go to the smaller name. Only the phrases' terms are counted.
    """
    asked = docs.sparkSession.range(1).select(
        F.explode(F.array_distinct(F.array(*[F.lit(p) for p in phrases]).cast("array<string>"))).alias("query"))
    wanted = asked.select("query", F.explode(F.array_distinct(token_array(F.col("query")))).alias("term"))
    # The caller's phrases, so the broadcasts are small.
    tokens = tokenize(docs).join(F.broadcast(wanted.select("term").distinct()), "term", "left_semi")
    tf = stage_shared(term_frequencies(tokens), "searched-terms")
    scores = tf_idf(tf, inverse_document_frequency(tf, document_count(docs)))
    # Summed in the order of the terms, so that partitioning cannot change the last digit.
    parts = F.sort_array(F.collect_list(F.struct("term", "tfidf")))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, part: acc + part["tfidf"])
    found = scores.join(F.broadcast(wanted), "term").groupBy("query", "doc").agg(F.round(total, 6).alias("score"))
    ranked = top_n_per_group(found, ["query"], [F.desc("score"), F.asc("doc")], n)
    return ranked.select("query", F.col("rank").cast("int").alias("rank"), "doc", "score")


def term_positions(corpus_files: DataFrame) -> DataFrame:
    """Where each term stands: (term, doc, path, position), the position counted within the file."""
    name = base_name(F.col("path"))
    files = corpus_files.select(name.alias("doc"), "path", F.posexplode(token_array(F.col("body"))).alias("_pos", "term"))
    return files.where(~F.col("doc").startswith("_") & ~F.col("doc").startswith(".")).select(
        "term", "doc", "path", (F.col("_pos") + 1).cast("bigint").alias("position"))


def phrase_terms(spark, phrases: Sequence[str]) -> DataFrame:
    """The terms of each different phrase: (phrase, nth, term, n_terms), nth counted from 0."""
    asked = spark.range(1).select(
        F.explode(F.array_distinct(F.array(*[F.lit(p) for p in phrases]).cast("array<string>"))).alias("phrase"))
    terms = token_array(F.col("phrase"))
    return asked.select("phrase", F.size(terms).alias("n_terms"), F.posexplode(terms).alias("nth", "term"))


def find_phrases(positions: DataFrame, terms: DataFrame) -> DataFrame:
    """(phrase, doc, occurrences, first_position) from an index of positions and :func:`phrase_terms`.

    Each term found votes for the place where its phrase would begin. The phrase stands where all of its terms
    agree, so a common term is spread over the places it votes for.
    """
    # The caller's phrases, so the broadcast is small.
    votes = positions.join(F.broadcast(terms), "term").withColumn("start", F.col("position") - F.col("nth"))
    found = votes.groupBy("phrase", "doc", "path", "start", "n_terms").agg(F.count(F.lit(1)).alias("_n"))
    return found.where(F.col("_n") == F.col("n_terms")).groupBy("phrase", "doc").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("start").alias("first_position"))
