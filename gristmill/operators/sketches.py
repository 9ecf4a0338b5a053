"""Approximate aggregates built on Spark's mergeable sketches.

Each sketch is built per task and merged, so memory per group is bounded by the sketch size,
not by the number of distinct values:

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which stay exact-sized lists
  for small groups and switch to a fixed register array for large ones;
* quantiles use ``percentile_approx``, whose answer is always one of the input values;
* heavy hitters use the frequent-items sketch of ``approx_top_k``, whose count error is at
  most a fixed fraction of the rows, whatever the number of distinct keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: log2 of the HyperLogLog register count: 4,096 registers, about 1.6% relative error.
HLL_LG_K = 12

#: Items a frequent-items sketch tracks; its count error is below 3.5 / this share of rows.
TOP_K_TRACKED = 10_000


def approx_distinct_by(df: DataFrame, key: str, value: str, lg_k: int = HLL_LG_K,
                       name: str = "estimate") -> DataFrame:
    """Estimated distinct non-null ``value`` per non-null ``key``."""
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    sketch = F.hll_sketch_agg(F.col(value), lg_k)
    return rows.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(name))


def approx_quantiles_by(df: DataFrame, key: str, value: str,
                        probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                        accuracy: int = 1000,
                        names: Sequence[str] = ("p50", "p90", "p99")) -> DataFrame:
    """Approximate quantiles of ``value`` per ``key``; rank error at most n / accuracy."""
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), list(probabilities), accuracy)
    agg = rows.groupBy(key).agg(q.alias("_q"))
    return agg.select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, n: int, tracked: int = TOP_K_TRACKED,
                  name: str = "estimate") -> DataFrame:
    """The ``n`` most frequent non-null keys with estimated counts, in one pass.

    Ranked by estimate descending, then key ascending. The sketch is merged across tasks;
    only its at most ``tracked`` entries ever meet in one place.
    """
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_item"))
    top = rows.agg(F.expr(f"approx_top_k(_item, {int(n)}, {int(tracked)})").alias("_top"))
    items = top.select(F.explode("_top").alias("_e")).select(
        F.col("_e.item").alias(key), F.col("_e.count").cast("bigint").alias(name))
    # At most n rows: an ordering window without partitions is bounded here.
    order = Window.orderBy(F.desc(name), F.asc(key))
    return items.select(F.row_number().over(order).cast("int").alias("rank"), key, name)


def distinct_sketches(df: DataFrame, key: str, value: str, lg_k: int = 14) -> DataFrame:
    """One mergeable HyperLogLog sketch of ``value`` per ``key``: (key, sketch). With 16,384
    registers an estimate is off by about 0.8%."""
    return df.groupBy(key).agg(F.hll_sketch_agg(F.col(value), lg_k).alias("sketch"))


def merged_estimates(sketches: DataFrame, key: Column, name: str) -> DataFrame:
    """Estimated distinct values per coarser ``key``, from stored sketches alone."""
    return sketches.groupBy(key.alias(name)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("estimate"))
