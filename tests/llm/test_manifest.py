import hashlib
import zlib

import pytest

from gristmill.llm import manifest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root and each node's siblings, left and right, by building the whole tree."""
    place, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(place):
            run = i - i % 8
            paths[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 8])))
            place[k] = i // 8
        nodes = [digest("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain(docs):
    langs = sorted({d[2] for d in docs}, key=lambda x: (x is not None, (x or "").encode()))
    parts = {x: sorted((d for d in docs if d[2] == x), key=lambda d: (d[0] is not None, d[0] or 0, leaf(d))) for x in langs}
    trees = {x: tree([leaf(d) for d in parts[x]]) for x in langs}
    root, above = tree([trees[x][0] for x in langs])
    out = []
    for x, rest in zip(langs, above):
        for d, path in zip(parts[x], trees[x][1]):
            path = path + rest
            changed = d
            if d[0] is not None and d[4] is not None and zlib.crc32(str(d[0]).encode()) % 3 == 0:
                changed = (*d[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in d[4]))
            node = leaf(changed)
            for left, right in path:
                node = digest(left + node + right)
            out.append((d[0], leaf(d), trees[x][0], root, digest("".join(a + b for a, b in path)), node, node == root))
    return sorted(out, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string"


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_every_proof_equals_that_of_the_whole_tree(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels)
    sizes = {"en": 150, "de": 65, None: 9, "": 8, "fr": 1, "É": 2, "zz": 64}
    sizes |= {f"l{i}": 1 for i in range(10)}
    docs = []
    for lang, n in sizes.items():
        for _ in range(n):
            i = len(docs) * 7919 % 100003 - 50
            docs.append((i, f"s{i % 3}" if i % 5 else None, lang, i % 90, f"Text É {i} Abc" if i % 7 else None))
    docs += [(None, None, "en", None, "A"), (None, None, "en", None, "B"), docs[0], docs[0]]
    spark.createDataFrame([(*d, "x") for d in docs], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = manifest.document_manifest(spark, scratch).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs)


def test_a_lone_document_and_an_empty_table(spark, scratch):
    one = (3, "s", "en", 4, "text")
    for name, rows in (("one", [(*one, "x")]), ("none", [])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/{name}/documents.parquet")
    row = manifest.document_manifest(spark, f"{scratch}/one").first()
    assert row.leaf == row.subroot == row.root == leaf(one) and row.proof_sha256 == digest("")
    assert manifest.document_manifest(spark, f"{scratch}/none").count() == 0
