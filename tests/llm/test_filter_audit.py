import itertools
import random
import re
from collections import Counter

import pyarrow as pa

from gristmill.llm import filter_audit


def _texts():
    """Made-up texts, each failing some of the filters."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeé漢") for _ in range(pick.randint(1, 12)))
    texts = [None, "", " ", "x", "\xa0 a", "a\x0bb\x0cc\rd", "#", "long" * 500 + " " + "long" * 500 + " " + "long" * 499]
    for i in range(60):
        words = [word() for _ in range(pick.choice([3, 199, 200, 260]))]
        if i % 3 == 0:
            words = [pick.choice(words[:40]) for _ in words]
        if i % 4 == 0:
            words = [w.upper() for w in words]
        if i % 5 == 0:
            words[1] = "$"
        texts.append(pick.choice([" ", "\n", " \t "]).join(words))
    return texts


def test_one_pass_counts_what_each_text_holds():
    texts = _texts()
    got = filter_audit.count_text(pa.array(texts))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert [int(got[c][i]) for c in got] == [
            len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)),
            len(re.findall(r"[#$%&*|]", text))], i


def test_words_with_equal_hashes_are_told_apart():
    import numpy as np
    data = np.frombuffer(b"ab cd ab ab efghijklmnop efghijklmnoq", dtype=np.uint8)
    starts, ends = np.array([0, 3, 6, 9, 12, 25]), np.array([2, 5, 8, 11, 24, 37])
    rows, hashes = np.array([0, 0, 0, 1, 1, 1]), np.zeros(6, dtype=np.uint64)
    first = filter_audit.different_words(data, starts, ends, rows, hashes)
    assert sorted((rows[i], data[starts[i]:ends[i]].tobytes()) for i in first) == [
        (0, b"ab"), (0, b"cd"), (1, b"ab"), (1, b"efghijklmnop"), (1, b"efghijklmnoq")]


def plain(docs, labels):
    seen, fails = {}, {}
    for key, text, _ in docs:
        seen[text or ""] = min(key, seen.get(text or "", key))
    for key, text, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)),
                 seen[text] < key]
        fails[key] = {f for f, failed in zip("ABCDE", tests) if failed}
    rows, removed_by = {}, Counter()
    for part in {lang or "" for *_, lang in docs}:
        own = [key for key, _, lang in docs if (lang or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {k for k in left if f in fails[k]}
                redundant = sum(f in fails[k] for k in own) - len(gone)
                left -= gone
                removed_by[part, f] += len(gone)
                rows[part, order, step] = [len(left), len(gone), redundant, sum(fails[k] == {f} for k in own),
                                           sum(labels.get(k, (0, 0))[0] == 1 for k in gone),
                                           sum(labels.get(k, (0, 0))[1] == 1 for k in gone)]
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_audit_equals_applying_every_order(spark):
    pick = random.Random(4)
    texts = _texts() + [pick.choice(_texts()) for _ in range(60)]
    docs = [(i * 7 % 1009, t, pick.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    labels = {key: (pick.choice([0, 1, None]), pick.choice([0, 1, None])) for key, *_ in docs[::2]}
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string").selectExpr("*", "1 AS n", "2 AS part")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_sets(filter_audit.text_facts(df), marks))
    assert {tuple(r[:3]): tuple(r[3:]) for r in got.collect()} == plain(docs, labels)


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    run = lambda rows: filter_audit.audit(filter_audit.failure_sets(filter_audit.text_facts(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")), labels))
    rows = run([(1, "a", "en"), (1, "a", "en"), (None, "a", "en"), (None, "b", "en")])
    first = rows.where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (2, 2, 1, 1)
    assert run([]).count() == 0
