"""Text report sinks.

Reports are plain text, one line per row, written with ``errorifexists`` so a job never
overwrites an earlier result. Numbers print the way Spark casts them to text, which for
doubles is the JVM's shortest form (``1.5``, ``1.2345678E7``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tab_line(*cols: str | Column) -> Column:
    """Fields joined by tabs; a null field prints as the empty string."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in cols]
    return F.concat_ws("\t", *parts)


def write_lines(df: DataFrame, path: str, line: Column) -> None:
    """Write one text line per row, in the row order of ``df``; fails if ``path`` exists."""
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_key_count(df: DataFrame, path: str, key: str, count: str = "count") -> None:
    """``key<TAB>count`` lines."""
    write_lines(df, path, tab_line(key, count))


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a typed table; fails if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that several outputs share one
    computation and the lineage ends at a table in shared storage."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def stage_shared(df: DataFrame, name: str) -> DataFrame:
    """:func:`stage` under a fresh path in the session's shared checkpoint folder, or ``df``
    unchanged when the session has none."""
    from gristmill.session import checkpoint_dir, work_path
    spark = df.sparkSession
    try:
        checkpoint_dir(spark)
    except RuntimeError:
        return df
    return stage(df, work_path(spark, name))
