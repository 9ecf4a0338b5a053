import random

from gristmill.llm import compression_quality as quality

# Texts made up for the test: prose of common words, and the same words as shouted lists.
WORDS = "the of and house garden river stone light water morning people children song".split()


def _text(i, good):
    pick = random.Random(i)
    words = [pick.choice(WORDS) for _ in range(pick.randint(5, 300))]
    return " ".join(words) + "." if good else " | ".join(w.upper() + "!!" for w in words)


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, _text(i, i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, text string, label int")
    model = quality.fit(df, df.where("id < 200"))
    texts = rows[200:] + [(900, None, 1), (901, "", 1), (902, _text(5, True) * 300, 1)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score int")
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    right = sum((got[i] >= 0.5) == bool(label) for i, _, label in rows[200:])
    assert right >= 97
    assert got[900] == got[901]


def test_what_marks_a_text_after_its_opening_is_learnt(spark):
    def text(i):
        opening = " ".join(random.Random(1000 + i).choices(WORDS, k=700))
        return opening + " " + _text(i, i % 2 > 0) * 3

    rows = [(i, text(i), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, text string, label int")
    model = quality.fit(df, df.where("id < 200"))
    assert b"!!" in model.bad and b"!!" not in model.good
    got = {r.id: r.score for r in quality.score(df.where("id >= 200"), model, id_col="id").collect()}
    assert sum((got[i] >= 0.5) == bool(i % 2) for i in got) >= 90


def test_long_texts_give_pieces_from_start_to_end():
    long = b"".join(b"%07d " % i for i in range(20000))
    held = quality._examples([long, b"short", long], size=30000)
    assert len(held) <= 30000 and b"\nshort\n" in held
    assert held.startswith(long[:100]) and held.endswith(long[-100:])
    assert quality._examples([b"one", b"two"]) == b"one\ntwo"


def test_without_both_labels_every_score_is_even(spark):
    df = spark.createDataFrame([(1, "text", 1)], "id long, text string, label int")
    model = quality.fit(df, df)
    assert [r.score for r in quality.score(df, model, id_col="id").collect()] == [0.5]
    assert quality.score(df.limit(0), model, id_col="id").count() == 0
