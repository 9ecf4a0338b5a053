import random
from collections import Counter

from gristmill.llm import decontaminate

# Sentences made up for the test.
PICK = random.Random(3)
prose = lambda n: " ".join("".join(PICK.choice("abcdefgh") for _ in range(PICK.randint(2, 8))) for _ in range(n))
ITEMS = [prose(n) for n in (14, 30, 60, 60)] + ["too short", None, ""]


def _docs():
    one = ITEMS[2].split()
    near, far = one[:], one[:]
    near[30] = "changed"
    for i in range(0, 60, 8):
        far[i] = "changed"
    return [(0, prose(300)), (1, prose(90) + "\n" + ITEMS[0].upper() + "! " + prose(50)), (2, ITEMS[1]),
            (3, prose(40) + " " + " ".join(near) + " " + prose(9)), (4, prose(10) + " ".join(far)), (5, None),
            (6, ""), (7, ITEMS[0] + " " + ITEMS[3]), (8, prose(20000) + " " + ITEMS[1]), (9, "too short"),
            (10, " ".join(one[:20])), (2, ITEMS[1])]


def test_items_are_found_where_they_lie(spark):
    docs = spark.createDataFrame([(*d, 0) for d in _docs()], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    rows = decontaminate.leaks(docs, items).collect()
    found = sorted((r.doc_id, r.item_id, r.first_word) for r in rows)
    assert found == [(1, 0, 90), (2, 1, 0), (2, 1, 0), (3, 2, 40), (7, 0, 0), (7, 3, 14), (8, 1, 20000)]
    assert all(r.similarity == 1 for r in rows if r.doc_id != 3)
    kept = decontaminate.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6, 9, 10]


def test_benchmarks_of_several_passes_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame(_docs(), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    monkeypatch.setattr(decontaminate, "PASS_BYTES", 300)
    assert decontaminate.leaks(docs, items).count() == 7
    assert decontaminate.leaks(docs, items.limit(0)).count() == 0
    assert decontaminate.without_leaks(docs, items.limit(0)).count() == len(_docs())
    assert decontaminate.leaks(docs.limit(0), items).count() == 0


def _best_window(text, item):
    """The highest weighted Jaccard similarity of an item and any window of its length, by brute force."""
    def bag(words):
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    words, wanted = text.split(), item.split()
    scores = [0.0]
    for start in range(len(words) - 4):
        a, b = bag(words[start:start + len(wanted)]), bag(wanted)
        scores.append((a & b).total() / (a | b).total())
    return max(scores)


def test_the_items_found_are_those_that_brute_force_finds(spark):
    pick = random.Random(8)
    items = [prose(pick.randint(20, 70)) for _ in range(40)]
    texts = []
    for _ in range(150):
        words = pick.choice(items).split()
        for place in pick.sample(range(len(words)), pick.randint(0, 3)):
            words[place] = "changed"
        texts.append(" ".join([prose(pick.randint(1, 30)), *words, prose(pick.randint(1, 30))]))
    expected = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if _best_window(t, item) >= 0.8}
    found = decontaminate.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert 50 < len(expected) < 150
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
