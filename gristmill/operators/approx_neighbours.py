"""Approximate k nearest neighbours on a grid, for training sets too large to search exhaustively.

The grid's cells have width ``cell``, and a region is a block of cells. A query is searched once, in its
own region, which also holds copies of the training points in the cells around it. So any training
point closer than ``cell`` to the query is found, and the answer is exact whenever the k-th neighbour
is nearer than the cell width; the width defaults to a multiple of the training set's per-feature spread.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristmill.operators.neighbours import (QUERY_BLOCK, TRAIN_BLOCK, nearest_neighbours, ranked,
                                            search_blocks)
from gristmill.sinks.reports import stage_shared

#: Training points for which a cell is one standard deviation wide.
POINTS_PER_SPREAD = 4000
#: Cells along each side of a region.
SIDE = 4


def default_cell_width(train: DataFrame, dims: int) -> float:
    """The mean standard deviation of the features, made finer as the points grow in number, so
    that a cell holds about as many points at every size."""
    stats = train.agg(F.count(F.lit(1)).alias("n"), *[F.stddev_pop(F.col("features")[i]).alias(f"s{i}")
                                                      for i in range(dims)]).first()
    spread = sum((v or 0.0) for v in stats[1:]) / dims
    return max(spread * min(1.0, (POINTS_PER_SPREAD / max(1, stats[0])) ** (1 / dims)), 1e-9)


def _cell(features, width: float, dims: int):
    return F.array(*[F.floor(features[i] / F.lit(width)).cast("bigint") for i in range(dims)])


def _region(cell: Column, offset: Column) -> Column:
    """The name of the region that holds the cell at ``offset`` from another."""
    return F.array_join(F.zip_with(cell, offset, lambda c, o: F.floor((c + o) / SIDE).cast("string")), ",")


def grid_nearest_neighbours(queries: DataFrame, train: DataFrame, k: int = 3,
                            cell: float | None = None, dims: int = 4) -> DataFrame:
    """(query_id, rank, train_id, label, dist2) for k neighbours per query.

    A region with many points is searched in slices of bounded size. The few queries that find fewer
    than k points in their region are searched exactly.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    width = cell or default_cell_width(train, dims)
    home = _cell(F.col("features"), width, dims)
    offsets = F.array(*[F.array(*[F.lit(o) for o in combo])
                        for combo in itertools.product((-1, 0, 1), repeat=dims)])
    queries = stage_shared(queries.select("point_id", "features", _region(home, F.array(*[F.lit(0)] * dims))
                                          .alias("region")), "queries-in-regions")
    known = stage_shared(train.select(
        F.col("point_id").alias("train_id"), "label", "features",
        F.explode(F.array_distinct(F.transform(offsets, lambda o: _region(home, o)))).alias("region")),
        "training-points-in-regions")
    slices = lambda df, size, name: df.groupBy("region").agg(
        F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))
    sizes = stage_shared(slices(queries, QUERY_BLOCK, "query_slices")
                         .join(slices(known, TRAIN_BLOCK, "train_slices"), "region"), "regions")
    blocks = sizes.agg(F.sum(F.col("query_slices") * F.col("train_slices"))).first()[0] or 0
    own = lambda point, n: F.pmod(F.xxhash64(point), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asked = queries.join(sizes, "region").select(
        F.col("point_id").alias("row_id"), "point_id", "features", "region",
        own("point_id", "query_slices").alias("query_slice"), every("train_slices").alias("train_slice"))
    near = known.join(sizes, "region").select(
        "train_id", "label", "features", "region",
        own("train_id", "train_slices").alias("train_slice"), every("query_slices").alias("query_slice"))
    found = search_blocks(asked, near, ["region", "query_slice", "train_slice"], blocks, k)
    found = stage_shared(found.where(F.size("_nn") == k).withColumnRenamed("row_id", "point_id"), "near-neighbours")
    lacking = queries.join(found, "point_id", "left_anti")
    return ranked(found).unionByName(nearest_neighbours(lacking, train, k))
