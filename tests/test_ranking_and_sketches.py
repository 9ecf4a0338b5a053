import math
import random

import pytest
from pyspark.sql import functions as F

from gristmill.operators import sketches
from gristmill.operators.ranking import rank_rows, top_n


def skewed_rows(n=20000, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows; the rest follow a long tail.
        key = "hot" if rng.random() < 0.33 else f"k{int(rng.paretovariate(1.2)) % 3000}"
        rows.append((key, f"c{rng.randint(0, 400)}", rng.randint(0, 10_000)))
    return rows


def test_rank_rows_matches_sorted_positions(spark):
    rng = random.Random(2)
    rows = [(f"k{i}", rng.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "key string, count long").repartition(11)
    ranked = rank_rows(df, [F.desc("count"), F.asc("key")]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r["rank"], r["key"], r["count"]) for r in ranked] == \
        [(i + 1, k, c) for i, (k, c) in enumerate(expected)]


def test_top_n(spark):
    df = spark.createDataFrame([(f"k{i}", i % 7) for i in range(100)], "key string, v long")
    got = [(r["rank"], r["key"]) for r in top_n(df, 3, [F.desc("v"), F.asc("key")]).collect()]
    assert got == [(1, "k13"), (2, "k20"), (3, "k27")]


def test_sketches_stay_within_bounds(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "key string, client string, size long").repartition(8)
    exact = {}
    for k, c, _ in rows:
        exact.setdefault(k, set()).add(c)
    est = {r[0]: r[1] for r in sketches.approx_distinct_by(df, "key", "client").collect()}
    assert set(est) == set(exact)
    close = sum(1 for k in est if abs(est[k] - len(exact[k])) <= 0.05 * len(exact[k]) + 1)
    assert close >= 0.95 * len(est)
    assert all(est[k] >= 1 and abs(est[k] - len(exact[k])) <= 0.25 * len(exact[k]) + 2 for k in est)

    sizes = {}
    for k, _, s in rows:
        sizes.setdefault(k, []).append(s)
    for r in sketches.approx_quantiles_by(df, "key", "size").collect():
        values = sorted(sizes[r["key"]])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1

    counts = {}
    for k, _, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    total = len(rows)
    top = sketches.heavy_hitters(df, "key", 20).collect()
    assert len(top) == 20 and top[0]["key"] == max(counts, key=counts.get)
    assert all(abs(r["estimate"] - counts[r["key"]]) <= 0.001 * total for r in top)
    twentieth = sorted(counts.values(), reverse=True)[19]
    returned = {r["key"] for r in top}
    assert all(k in returned for k, c in counts.items() if c > twentieth + 0.002 * total)
