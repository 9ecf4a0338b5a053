import random

import numpy as np
import pytest

from gristmill.llm import suffix_dedup


def plain(docs):
    """What must stay of each document, by comparing all strings."""
    first = {}
    for key, text in docs:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            first[data[i:i + 50]] = min(key, first.get(data[i:i + 50], key))
    out = []
    for key, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < key:
                gone[i:i + 50] = True
        runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
        out.append((key, len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return sorted(out)


def _docs():
    """Made-up texts that share passages, lie one in another, repeat themselves or are odd."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdé") for _ in range(pick.randint(1, 9)))
    shared = [" ".join(word() for _ in range(n)) for n in (8, 12, 20, 40, 150)]
    docs = []
    for i in range(120):
        parts = [" ".join(word() for _ in range(pick.randint(0, 30))) for _ in range(3)]
        parts.insert(pick.randint(0, 3), pick.choice(shared)[pick.randint(0, 20):])
        docs.append((pick.randint(0, 10**9), " ".join(parts)))
    docs += [(5, docs[0][1]), (6, docs[0][1]), (7, "ab" * 400), (8, "x" + "ab" * 300), (9, None), (10, ""),
             (11, "short"), (12, "short"), (13, "z" * 49), (14, "z" * 50), (15, "z" * 51), (-3, shared[4]),
             (16, shared[3] * 3), (17, "漢字" * 30), (18, "漢字" * 31)]
    return docs


@pytest.mark.parametrize("hot_shards", [256, 1])
def test_removal_equals_comparing_all_strings(spark, hot_shards):
    docs = _docs()
    df = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, shard int")
    got = suffix_dedup.remove_repeats(df, shard_bytes=6000, hot_shards=hot_shards)
    assert sorted((*r[:4], bytes(r[4])) for r in got.collect()) == plain(docs)


@pytest.mark.parametrize("n", [2, 6, 30])
def test_passages_too_short_to_go_stay(spark, n):
    docs = [(i, f"{i} " * 9 + "the same forty bytes in every text, here" + f" {i}" * 9) for i in range(n)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), shard_bytes=300)
    assert sorted((*r[:4], bytes(r[4])) for r in got.collect()) == plain(docs)
    assert all(r.n_removed == 0 for r in got.collect())


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(b"abracadabra" * 9 + b"\0\0aab\0" + b"zab" * 40 + b"\0" * 20, dtype=np.uint8)
    order = suffix_dedup.suffix_array(data)
    text = data.tobytes()
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    shared = suffix_dedup.common_prefixes(data, order, 50, lanes=7)
    for a, b in zip(order[:-1], order[1:]):
        same = next((k for k in range(50) if text[a + k:a + k + 1] != text[b + k:b + k + 1] or b + k >= len(text)), 50)
        assert shared[b] == same


def test_an_empty_table_gives_no_rows(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
