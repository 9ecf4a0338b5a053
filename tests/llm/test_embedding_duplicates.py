import numpy as np

from gristmill.llm import embedding_duplicates


def plain(rows, similarity=0.9):
    """Links and components by comparing all vectors."""
    usable = [i for i, (_, v) in enumerate(rows)
              if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    units = np.array([rows[i][1] for i in usable], dtype=np.float32).astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= similarity
    np.fill_diagonal(linked, False)
    out = {key: (0, key) for key, _ in rows}
    seen = set()
    for i in range(len(usable)):
        if i in seen:
            continue
        group, todo = {i}, [i]
        while todo:
            new = set(np.flatnonzero(linked[todo.pop()]).tolist()) - group
            group |= new
            todo += new
        seen |= group
        least = min(rows[usable[j]][0] for j in group)
        out |= {rows[usable[j]][0]: (int(linked[j].sum()), least) for j in group}
    return out


def _near(random, centre, spread, n):
    """Made-up vectors around a centre; the larger the spread, the farther apart."""
    return centre / np.linalg.norm(centre) + spread * random.standard_normal((n, len(centre))) / 8


def _rows():
    random = np.random.default_rng(8)
    groups = [random.standard_normal((600, 64))]
    for spread, n in [(0.0, 40), (0.01, 300), (0.15, 60), (0.2, 60), (0.3, 60), (0.35, 40), (0.45, 40)]:
        groups.append(_near(random, random.standard_normal(64), spread, n))
    vectors = np.concatenate(groups)
    vectors *= random.uniform(0.01, 100, (len(vectors), 1))
    ids = random.permutation(len(vectors) * 3)[:len(vectors)]
    return list(zip(ids.tolist(), vectors.tolist()))


def test_links_equal_comparing_all_vectors(spark):
    odd = [[0.0] * 64, [1.0] * 63 + [None], [1.0] * 63 + [float("nan")], [1.0] * 63 + [float("inf")], None, [], [1.0]]
    rows = _rows() + [(10_000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS ball", "2 AS data")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.link_vectors(df).collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    assert all(got[k][0] <= want[k][0] for k in want), "links that do not exist"
    assert sum(g[0] for g in got.values()) >= 0.99 * sum(w[0] for w in want.values())
    assert sum(got[k][1] != want[k][1] for k in want) <= 0.01 * len(want)


def test_small_balls_and_blocks_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BALL", 7)
    monkeypatch.setattr(embedding_duplicates, "BLOCK", 5)
    monkeypatch.setattr(embedding_duplicates, "SHARD", 64)
    random = np.random.default_rng(9)
    near = np.concatenate([_near(random, random.standard_normal(64), s, 60) for s in (0.0, 0.02, 0.15)])
    rows = list(enumerate(near.tolist()))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_duplicates.link_vectors(df).collect()}
    assert got == plain(rows)


def test_repeated_ids_and_tables_without_vectors(spark):
    run = lambda rows: sorted(map(tuple, embedding_duplicates.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()), key=str)
    assert run([]) == []
    assert run([(1, None), (2, [0.0])]) == [(1, 0, 1), (2, 0, 2)]
    assert run([(1, [1e200, 0.0]), (1, [1e-200, 0.0]), (None, [2.0, 0.1]), (4, [0.0, 1.0])]) == [
        (1, 2, 1), (1, 2, 1), (4, 0, 4), (None, 2, 1)]
