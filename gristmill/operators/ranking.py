"""Ordering, ranking and per-group maxima.

No operator here puts a whole table, or a whole group, into one task:

* :func:`rank_rows` numbers a totally ordered table with a range-partitioned sort and a
  per-partition offset table, instead of a window without ``PARTITION BY``.
* :func:`max_rows_per_group` joins rows to their group's maximum, which is stored first, so that
  Spark picks the join by its size.
* :func:`top_rank_per_group` ranks inside salted sub-groups first, so a group holding a third
  of all rows is sorted by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def sort_counts(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """A count report ordered by count descending, then key, with the count first."""
    return counts.select(count, key).orderBy(F.desc(count), F.asc(key))


def rank_rows(df: DataFrame, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order``, which must be a total order.

    The table is range-partitioned and sorted; each row's position is its index inside its
    sorted partition plus the number of rows in the partitions before it. The ids are taken
    once and the tagged table is checkpointed to the shared checkpoint folder, so both
    branches see the same numbering even when a task is retried.
    """
    from gristmill.session import checkpoint_dir
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*_cols(order))
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                           F.min("_id").alias("_first"))
    # One row per partition: a window without PARTITION BY is bounded by the partition count.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first",
                              F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = tagged.join(F.broadcast(offsets), "_part")
    position = (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).cast("bigint")
    return (ranked.withColumn(rank_col, position)
            .drop("_part", "_id", "_first", "_before")
            .orderBy(rank_col))


def top_n(df: DataFrame, n: int, order: Sequence[str | Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit(n)`` plans as a per-task top-n followed by a merge of at most
    ``n`` rows per task, so the final single-partition window sees only ``n`` rows.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    head = df.orderBy(*_cols(order)).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with their 1-based position.

    Spark plans a partial ``WindowGroupLimit`` before the shuffle, so every task forwards
    at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def _at_maximum(rows: DataFrame, maxima: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    same = [rows[g].eqNullSafe(maxima[f"_g{i}"]) for i, g in enumerate(group)]
    return rows.join(maxima, [*same, rows[value] == maxima["_max"]], "left_semi")


def _maxima(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    return rows.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]).agg(F.max(value).alias("_max"))


def max_rows_per_group(df: DataFrame, group: str | Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals its group's maximum; ties and repeated rows are kept.

    The maxima are found and stored first, one row for each group. Spark then knows their size: it
    filters the rows where they are read if the maxima are few, and joins by group if not. Rows with
    a null ``value`` never qualify; a null group key is a group of its own.
    """
    from gristmill.sinks.reports import stage_shared
    group = [group] if isinstance(group, str) else list(group)
    rows = df.where(F.col(value).isNotNull())
    return _at_maximum(rows, stage_shared(_maxima(rows, group, value), "maxima"), group, value)


def top_rank_per_group(df: DataFrame, group: str | Sequence[str], value: str,
                       salt_buckets: int | None = None) -> DataFrame:
    """Every row ranked first by ``value`` descending within its group, ties kept.

    Rows are ranked inside (group, salt) sub-groups, where the salt is a hash of the whole row. Spark
    drops all but the leaders in the tasks that read the rows. A leader is first in its group when it
    equals the best leader. The result equals :func:`max_rows_per_group`. There are as many salts as
    shuffle partitions by default.
    """
    from gristmill.sinks.reports import stage_shared
    salt_buckets = salt_buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = [group] if isinstance(group, str) else list(group)
    rows = df.where(F.col(value).isNotNull())
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    local = Window.partitionBy(*[F.col(g) for g in group], F.col("_salt")).orderBy(F.desc(value))
    leaders = stage_shared(rows.withColumn("_salt", salt).withColumn("_rank", F.rank().over(local))
                           .where(F.col("_rank") == 1).drop("_salt", "_rank"), "leaders")
    return _at_maximum(leaders, _maxima(leaders, group, value), group, value)
