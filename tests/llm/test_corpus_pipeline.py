import numpy as np
import pytest

import corpus_pipeline
from gristmill.llm import bpe

# Texts made up for the test.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = " ".join(f"question{chr(97 + i % 26)}{chr(97 + i // 26)} asks" for i in range(40))


def test_every_decision_takes_effect(spark, scratch):
    tale = lambda i: " ".join(f"{w}{'xyz'[i % 3]} {chr(97 + i)}" for w in ("river stone light water morning".split() * 8))
    docs = [(1, tale(1), "en", "a"), (2, tale(1) + " end", "en", "a"), (3, tale(2) + " " + ITEM, "en", "a"),
            (4, tale(3) + " write to me@mail.example.org", "en", "b"), (5, None, "en", None), (6, "12 34", "en", "b"),
            (7, tale(1), None, "b")]
    rows = [(*d, len(d[1] or "")) for d in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4") for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(out) == [1, 4]
    ids = spark.createDataFrame([(4, bytearray(out[4].tobytes()))], "doc_id long, ids binary")
    assert bpe.decode(ids, bpe.vocabulary()).first().text == tale(3) + " write to <email>"


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_the_columns_also_of_an_empty_table(spark, scratch, stage):
    docs = spark.createDataFrame([], SCHEMA + ", node string")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = stage(spark, docs, scratch)
    assert out.columns == docs.columns and out.count() == 0
