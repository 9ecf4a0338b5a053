"""Validation modes shared by every ingest step.

``fail`` stops the job at the first invalid row, ``drop`` skips invalid rows. The check lives
in a filter, not in a projected column, so Catalyst cannot prune it away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("fail", "drop")


def check_mode(on_error: str) -> str:
    if on_error not in MODES:
        raise ValueError(f"on_error must be one of {MODES}, not {on_error!r}")
    return on_error


def enforce(df: DataFrame, valid: Column, on_error: str, message: Column) -> DataFrame:
    """Keep the rows where ``valid`` holds; in ``fail`` mode raise ``message`` on the first other."""
    check_mode(on_error)
    if on_error == "drop":
        return df.where(F.coalesce(valid, F.lit(False)))
    return df.where(F.when(F.coalesce(valid, F.lit(False)), F.lit(True))
                    .otherwise(F.raise_error(message)))
