"""The nearest neighbours of every vector in a table too large to compare all pairs.

Vectors are dealt into cells by their nearest centroid, and a vector is compared with those in the cells nearest to
it. How many cells that takes depends on the data: few if vectors lie in groups, many if they are spread
evenly. It is therefore measured, on some vectors whose true neighbours are found by one pass over the table.

Cells are searched in pairs of blocks, one task each, so a cell that holds a large share of all vectors takes more
tasks, not a larger one. The centroids are fitted on a bounded sample; every vector is indexed and searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristmill.sinks.reports import stage_shared

#: Vectors in a cell, on average, and cells at most; beyond that cells grow with the table.
CELL = 2048
MOST_CELLS = 4096
#: Vectors per cell that the centroids are fitted on, and rounds of fitting.
SAMPLE = 32
ROUNDS = 5
#: Vectors whose true neighbours tell how many cells to search, and the share of neighbours to find.
PROBED = 256
RECALL = 0.95
#: Vectors in one block of a search.
BLOCK = 8192


def _vectors(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances by matrix product: fast, and exact enough to choose by."""
    return (one * one).sum(axis=1)[:, None] + (other * other).sum(axis=1) - 2 * one @ other.T


def _closest(d2: np.ndarray, k: int) -> np.ndarray:
    """The columns of the ``k`` smallest values of each row."""
    return np.argpartition(d2, k - 1, axis=1)[:, :k] if k < d2.shape[1] else np.tile(np.arange(d2.shape[1]), (len(d2), 1))


def fit_centroids(sample: np.ndarray, cells: int) -> np.ndarray:
    """Centroids of a sample by k-means."""
    random = np.random.default_rng(5)
    centroids = sample[random.permutation(len(sample))[:cells]]
    for _ in range(ROUNDS):
        own = np.concatenate([_distances(part, centroids).argmin(axis=1) for part in np.array_split(
            sample, -(-len(sample) // 4096))])
        counts = np.bincount(own, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def _search(table: pa.Table, k: int, dims: int) -> pa.Table:
    """The ``k`` nearest members of a block for each vector that asks: (id, found)."""
    asks = table.filter(table["asks"])
    members = table.filter(pc.invert(table["asks"]))
    kinds = {"id": pa.int64(), "neighbour_id": pa.list_(pa.int64()), "dist2": pa.list_(pa.float64())}
    if not asks.num_rows or not members.num_rows:
        return pa.table({c: pa.array([], t) for c, t in kinds.items()})
    points, ids = _vectors(members["vector"], dims), members["id"].to_numpy()
    queries, own = _vectors(asks["vector"], dims), asks["id"].to_numpy()
    found, d2 = [], []
    for start in range(0, len(queries), 512):
        part, names = queries[start:start + 512], own[start:start + 512]
        rough = np.where(names[:, None] == ids, np.inf, _distances(part, points))
        near = _closest(rough, k)
        exact = ((part[:, None, :] - points[near]) ** 2).sum(axis=2)
        exact[names[:, None] == ids[near]] = np.inf
        order = np.lexsort((ids[near], exact))
        found += [ids[near[i, o]] for i, o in enumerate(order)]
        d2 += [exact[i, o] for i, o in enumerate(order)]
    return pa.table({"id": pa.array(own), "neighbour_id": pa.array(found, kinds["neighbour_id"]),
                     "dist2": pa.array(d2, kinds["dist2"])})


SEARCHED = "id long, neighbour_id array<long>, dist2 array<double>"


def _merge(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest over all blocks: (id, near), an array of (dist2, neighbour_id)."""
    # Each block sends its k best, so an array holds k entries for each block searched.
    pairs = F.flatten(F.collect_list(F.arrays_zip("dist2", "neighbour_id")))
    real = F.filter(pairs, lambda p: p["dist2"] < float("inf"))
    return found.groupBy("id").agg(F.slice(F.array_sort(real), 1, k).alias("near"))


def _cells_needed(vectors: DataFrame, centroids: np.ndarray, k: int, dims: int) -> int:
    """How many cells have to be searched for ``RECALL`` of all neighbours, by those of some vectors."""
    asked = vectors.orderBy(F.xxhash64("id")).limit(PROBED)
    some = asked.toArrow()
    names, points = some["id"].to_numpy(), _vectors(some["vector"], dims)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.table({"id": names, "vector": pa.array(points.tolist(), pa.list_(pa.float64())),
                            "asks": np.ones(len(names), dtype=bool)})
            table = pa.table({"id": batch.column("id"), "vector": batch.column("vector").cast(pa.list_(pa.float64())),
                              "asks": np.zeros(batch.num_rows, dtype=bool)})
            yield from _search(pa.concat_tables([own, table]), k, dims).to_batches()

    near = _merge(vectors.select("id", "vector").mapInArrow(scan, SEARCHED), k)
    pairs = near.select("id", F.explode("near.neighbour_id").alias("other"))
    # At most PROBED * k rows.
    true = pairs.join(vectors.select(F.col("id").alias("other"), "vector"), "other").select("id", "vector").toArrow()
    place = {name: i for i, name in enumerate(names.tolist())}
    ranks = np.argsort(np.argsort(_distances(points, centroids), axis=1), axis=1)
    cells = _distances(_vectors(true["vector"], dims), centroids).argmin(axis=1)
    needed = np.sort(ranks[[place[i] for i in true["id"].to_pylist()], cells])
    # One more than measured, for a vector may be alone in its own cell.
    return int(needed[min(len(needed) - 1, math.ceil(RECALL * len(needed)))]) + 2


def similar_vectors(vectors: DataFrame, k: int = 10, dims: int = 64, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(id, rank, neighbour_id, dist2): the ``k`` nearest other vectors of each, by squared distance.

    Vectors of another length than ``dims``, or with a null or a number that isn't finite, take no part. Ids are
    unique. At least ``RECALL`` of the true neighbours are found, as far as the measured vectors tell; in a table
    of one cell, all of them.
    """
    fit = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = stage_shared(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                         .where((F.size("vector") == dims) & fit), "valid-vectors")
    n = valid.count()
    cells = max(1, min(MOST_CELLS, n // CELL))
    if cells == 1:
        centroids, probes = np.zeros((1, dims)), 1
    else:
        sample = valid.select("vector").sample(min(1.0, 1.1 * SAMPLE * cells / n), seed=3).limit(SAMPLE * cells)
        centroids = fit_centroids(_vectors(sample.toArrow()["vector"], dims), cells)
        probes = _cells_needed(valid, centroids, k, dims)
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d2 = _distances(_vectors(batch.column("vector"), dims), shared.value)
            order = np.argsort(d2, axis=1)[:, :probes].astype(np.int32)
            yield pa.record_batch([batch.column("id"), batch.column("vector"),
                                   pa.array(list(order), pa.list_(pa.int32()))], names=["id", "vector", "cells"])

    placed = stage_shared(valid.mapInArrow(place, "id long, vector array<double>, cells array<int>"), "vectors-in-cells")
    asks = placed.select("id", "vector", F.explode("cells").alias("cell"))
    members = placed.select("id", "vector", F.get("cells", F.lit(0)).alias("cell"))
    blocks = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    # One row for each cell.
    sizes = F.broadcast(stage_shared(blocks(asks, "ask_blocks").join(blocks(members, "member_blocks"), "cell"), "cells"))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["cell", "ask_block", "member_block", "id", "vector", "asks"]
    asks = (asks.join(sizes, "cell").withColumn("ask_block", own("ask_blocks")).withColumn("asks", F.lit(True))
            .withColumn("member_block", every("member_blocks")).select(*columns))
    members = (members.join(sizes, "cell").withColumn("member_block", own("member_blocks")).withColumn("asks", F.lit(False))
               .withColumn("ask_block", every("ask_blocks")).select(*columns))
    found = asks.union(members).groupBy("cell", "ask_block", "member_block").applyInArrow(
        lambda table: _search(table, k, dims), SEARCHED)
    return _merge(found, k).select(F.col("id").alias(id_col), F.posexplode("near").alias("_pos", "_n")).select(
        id_col, (F.col("_pos") + 1).cast("int").alias("rank"), "_n.neighbour_id", "_n.dist2")
