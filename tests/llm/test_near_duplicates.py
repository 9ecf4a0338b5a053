import random
import re

import pytest

from gristmill.llm import near_duplicates

PICK = random.Random(11)
prose = lambda n: ["".join(PICK.choice("abcdefgh") for _ in range(PICK.randint(2, 8))) for _ in range(n)]


def _docs():
    """Made-up texts: near copies at many distances, exact copies, chains and odd rows."""
    docs = []
    for _ in range(12):
        base = prose(PICK.randint(8, 150))
        for _ in range(PICK.randint(1, 9)):
            words = base[:]
            for _ in range(PICK.randint(0, 6)):
                words[PICK.randrange(len(words))] = prose(1)[0]
            docs.append(" ".join(words))
    chain = prose(300)
    docs += [" ".join(chain[i:i + 200]) for i in range(0, 100, 12)]
    docs += [docs[0], docs[0].upper() + "!", None, "", "", "one", "One", "two words", " ?! ", "long " * 9000]
    return [(1000 - i, t) for i, t in enumerate(docs)]


def plain(docs):
    sets = {}
    for key, text in docs:
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        n = min(5, len(words))
        sets[key] = {tuple(words[i:i + 5]) for i in range(len(words) - n + 1)} if words else set()
    like = {a: [b for b in sets if b != a and sets[a] and
                len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets}
    out = {}
    for a in sets:
        seen, todo = {a}, [a]
        while todo:
            new = set(like[todo.pop()]) - seen
            seen |= new
            todo += new
        out[a] = (min(seen), len(like[a]))
    return out


@pytest.mark.parametrize("name, block", [("BLOCK", 512), ("BLOCK", 3), ("BLOCK_BYTES", 2000)])
def test_classes_and_links_equal_comparing_all_pairs(spark, monkeypatch, name, block):
    monkeypatch.setattr(near_duplicates, name, block)
    docs = _docs()
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, node int")
    rows = near_duplicates.classify(df).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == plain(docs)


def test_one_document_of_each_class_stays(spark):
    docs = _docs()
    df = spark.createDataFrame([(*d, "en") for d in [*docs, docs[0], docs[3]]], "doc_id long, text string, id string")
    kept = near_duplicates.keep_one(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for c, _ in plain(docs).values()})


def test_rows_that_repeat_an_id_are_documents_of_their_own(spark):
    one, two = " ".join(prose(40)), " ".join(prose(40))
    docs = [(1, one), (1, two), (1, one), (2, one + " end"), (3, two + " end"), (None, two)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = sorted(map(tuple, near_duplicates.classify(df).collect()), key=str)
    assert rows == sorted([(1, 1, 2), (1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2), (None, 1, 2)], key=str)


def test_one_copy_stays_where_ids_repeat_or_are_null(spark):
    one, two, other = (" ".join(prose(40)) for _ in range(3))
    docs = [(1, one), (2, two), (2, one + " end"), (3, other), (3, other + " end"), (None, two + " end"),
            (None, None), (4, None)]
    kept = near_duplicates.keep_one(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(kept) == 5
    assert {(1, one), (2, two), (None, None), (4, None)} < set(map(tuple, kept))


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicates.classify(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_column_may_have_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 5), (2, "A b c", 6)], "doc_id long, text string, _kept int")
    assert [tuple(r) for r in near_duplicates.keep_one(docs).collect()] == [(1, "a b c", 5)]
