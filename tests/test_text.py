import math
import os

from pyspark.sql import functions as F

from gristmill.operators import text
from gristmill.plans import corpus

# A corpus made up for the test.
FILES = {
    "a.txt": "apple apple banana\napple cherry",
    "b.txt": "apple banana banana",
    "c.txt": "apple 数据 数据",
    "d.txt": "apple Apple",
}


def corpus_table(spark, files):
    rows = [(f"corpus/x/{name}", body) for name, body in files.items()]
    return text.documents(spark.createDataFrame(rows, "path string, body string"))


def test_index_and_idf_on_worked_example(spark):
    docs = corpus_table(spark, FILES)
    tf = text.term_frequencies(text.tokenize(docs))
    index = {r["term"]: r for r in text.inverted_index(tf).collect()}
    assert index["apple"]["avg_freq"] == 1.5 and index["数据"]["avg_freq"] == 2.0
    assert [(p["doc"], p["tf"]) for p in index["apple"]["postings"]] == [
        ("a.txt", 3), ("b.txt", 1), ("c.txt", 1), ("d.txt", 1)]
    idf = {r["term"]: r["idf"] for r in text.inverse_document_frequency(
        tf, text.document_count(docs)).collect()}
    assert math.isclose(idf["apple"], math.log10(4 / 5))
    assert math.isclose(idf["banana"], math.log10(4 / 3))
    lines = {r[0] for r in text.inverted_index(tf).select(text.index_line(
        text.inverted_index(tf))).collect()}
    assert "[banana]\t1.50, a.txt:1; b.txt:2" in lines
    scores = text.tf_idf(tf, text.inverse_document_frequency(tf, text.document_count(docs)))
    report = {r[0] for r in scores.select(text.tfidf_line(scores)).collect()}
    assert "a.txt, apple, 3--0.09691001300805639\t" in report


def test_tokens_keep_odd_spaces_and_half_up_means(spark):
    docs = corpus_table(spark, {"v.txt": "a\u000bb c d e　f\r\ng\fh\t\ti",
                                "_SUCCESS": "", ".hidden": "x", "empty.txt": " \n "})
    tokens = [r["term"] for r in text.tokenize(docs).orderBy("position").collect()]
    assert tokens == ["a\u000bb", "c d", "e　f", "g", "h", "i"]
    assert text.document_count(docs).first()[0] == 2
    lengths = {r["doc"]: (r["tokens"], r["distinct_terms"]) for r in text.document_lengths(docs).collect()}
    assert lengths == {"v.txt": (6, 6), "empty.txt": (0, 0)}
    means = spark.createDataFrame([(9, 8), (201, 200), (3, 2), (1, 3)], "t long, d long")
    got = [r[0] for r in means.select(
        text.half_up_hundredths(F.col("t"), F.col("d"))).collect()]
    assert got == [113, 101, 150, 33]


def test_laws_on_generated_corpus(spark, data_root):
    root = f"{data_root}/sf0.001"
    tokens = corpus.corpus_tokens(spark, root)
    tf = corpus.term_document_counts(spark, root)
    assert tf.agg(F.sum("tf")).first()[0] == tokens.count()
    assert corpus.document_lengths(spark, root).count() == \
        corpus.corpus_document_count(spark, root).first()[0]
    top = corpus.frequent_terms(spark, root).collect()
    approx = {r["term"]: r["estimate"] for r in corpus.approx_frequent_terms(spark, root).collect()}
    total = tokens.count()
    exact = {r["term"]: r["total"] for r in top}
    for term, est in approx.items():
        if term in exact:
            assert abs(est - exact[term]) <= 0.0005 * total
