"""Readers for the raw tables the jobs receive, stored as Parquet.

Each reader names the columns it needs, so the scan reads nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_log": ["log_file", "line_no", "line"],
    "corpus_files": ["path", "body", "modified"],
    "customer_rows": ["line"],
    "order_rows": ["line"],
    "train_points": ["point_id", "line"],
    "query_points": ["point_id", "line"],
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lies in a folder of tables: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read a Parquet table; for a known raw table, only its documented columns."""
    df = spark.read.parquet(path)
    return df.select(*SCHEMAS[name]) if name in SCHEMAS else df


def read_named(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables."""
    return read_table(spark, table_path(root, name), name)
