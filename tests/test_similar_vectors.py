import numpy as np
import pytest

from gristmill.operators import similar_vectors


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def _check(found, vectors, k):
    """The share of true neighbours among the rows found; checks distances and ranks."""
    v = np.array([x for _, x in vectors], dtype=np.float32).astype(np.float64)
    ids = {key: i for i, (key, _) in enumerate(vectors)}
    d2 = ((v[:, None] - v[None]) ** 2).sum(axis=2)
    np.fill_diagonal(d2, np.inf)
    limit = np.sort(d2, axis=1)[:, k - 1]
    rows = {}
    for r in found.collect():
        true = d2[ids[r.vec_id], ids[r.neighbour_id]]
        assert abs(r.dist2 - true) <= 1e-9 * max(1, true)
        rows.setdefault(r.vec_id, []).append((r.rank, r.dist2, r.neighbour_id, true <= limit[ids[r.vec_id]]))
    for own in rows.values():
        own.sort()
        assert [r[0] for r in own] == list(range(1, len(own) + 1)) and len({r[2] for r in own}) == len(own)
        assert [r[1:3] for r in own] == sorted(r[1:3] for r in own)
    return sum(r[3] for own in rows.values() for r in own) / (k * len(vectors)), len(rows)


@pytest.mark.parametrize("spread", [0.3, 1.0])
def test_most_neighbours_are_found_in_a_few_cells(spark, monkeypatch, spread):
    monkeypatch.setattr(similar_vectors, "CELL", 100)
    monkeypatch.setattr(similar_vectors, "BLOCK", 150)
    random = np.random.default_rng(4)
    centres = random.standard_normal((12, 64))
    v = centres[random.integers(0, 12, 1500)] + spread * random.standard_normal((1500, 64))
    v[:400] = v[0]
    vectors = list(zip(random.permutation(5000)[:1500].tolist(), v.tolist()))
    recall, n = _check(similar_vectors.similar_vectors(_table(spark, vectors)), vectors, 10)
    assert recall >= 0.9 and n == 1500


def test_small_and_odd_tables(spark):
    random = np.random.default_rng(5)
    vectors = list(zip(range(300), random.standard_normal((300, 64)).tolist()))
    odd = [(900, None), (901, [1.0]), (902, [1.0] * 63 + [None]), (903, [1.0] * 63 + [float("nan")]), (904, [])]
    assert _check(similar_vectors.similar_vectors(_table(spark, vectors + odd)), vectors, 10) == (1.0, 300)
    few = similar_vectors.similar_vectors(_table(spark, vectors[:4] + odd))
    assert few.count() == 12
    assert similar_vectors.similar_vectors(_table(spark, odd[:1])).count() == 0
