"""Grouped counts, distinct counts and sums.

All of them aggregate partially before the shuffle, so a key that holds a large share of the
rows sends one partial row per task across the network, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _name(c: ColumnLike, default: str) -> str:
    return c if isinstance(c, str) else default


def count_by(df: DataFrame, key: ColumnLike, name: str = "count",
             key_name: str | None = None) -> DataFrame:
    """Rows per key; rows whose key is null are skipped."""
    key_name = key_name or _name(key, "key")
    keyed = df.select(_col(key).alias(key_name))
    return keyed.where(F.col(key_name).isNotNull()).groupBy(key_name).agg(
        F.count(F.lit(1)).alias(name))


def distinct_pairs(df: DataFrame, key: ColumnLike, value: ColumnLike,
                   key_name: str | None = None, value_name: str | None = None) -> DataFrame:
    """Distinct (key, value) pairs; a null on either side drops the row."""
    key_name = key_name or _name(key, "key")
    value_name = value_name or _name(value, "value")
    pairs = df.select(_col(key).alias(key_name), _col(value).alias(value_name))
    return pairs.where(F.col(key_name).isNotNull() & F.col(value_name).isNotNull()).distinct()


def count_distinct_by(df: DataFrame, key: ColumnLike, value: ColumnLike, name: str = "count",
                      key_name: str | None = None) -> DataFrame:
    """Exact number of distinct non-null values per key.

    A key whose values are all null is absent. The pairs are deduplicated on (key, value)
    first, which spreads a hot key over many tasks, and only then counted per key.
    """
    key_name = key_name or _name(key, "key")
    pairs = distinct_pairs(df, key, value, key_name=key_name, value_name="_value")
    return pairs.groupBy(key_name).agg(F.count(F.lit(1)).alias(name))


def exact_and_large(value: ColumnLike, scale: int = 2) -> tuple[Column, Column]:
    """A number as a decimal with ``scale`` places, or as a double where it is too large for one.
    One of the two is null. Spark gives a sum ten digits more, so the decimals can't overflow."""
    exact = _col(value).try_cast(f"decimal(28,{scale})")
    return exact, F.when(exact.isNull(), _col(value).cast("double"))


def joined_sum(exact: ColumnLike, large: ColumnLike) -> Column:
    """The sum over both columns of :func:`exact_and_large` as a double; null without any value."""
    small, rest = F.sum(_col(exact)).cast("double"), F.sum(_col(large))
    return F.coalesce(small + rest, small, rest)


def decimal_sum(value: ColumnLike, scale: int = 2) -> Column:
    """Exact sum at a fixed number of decimal places, given back as a double.

    Values with more places are rounded half up to ``scale`` first, so the result does not
    depend on the order in which partitions are combined. Values too large for a decimal are
    summed as doubles and added.
    """
    return joined_sum(*exact_and_large(value, scale))


def sum_by(df: DataFrame, key: ColumnLike, value: ColumnLike, scale: int | None = None,
           name: str = "total", key_name: str | None = None) -> DataFrame:
    """Sum of ``value`` per key; with ``scale``, an exact decimal sum returned as a double."""
    key_name = key_name or _name(key, "key")
    total = decimal_sum(value, scale) if scale is not None else F.sum(_col(value))
    return df.groupBy(_col(key).alias(key_name)).agg(total.alias(name))
