"""Column expressions for delimited text: field splitting and number tests."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number, optionally signed, optionally with an exponent: -20.25, 1.5e3, .5
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

#: A signed decimal integer; whether it fits in 32 bits is checked by the cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column, sep: str = "|") -> Column:
    """Fields of a line split at every ``sep``, one character, with no quoting.

    Empty fields after the last non-empty one are dropped, so ``a|b||`` has two fields.
    """
    return F.split(F.rtrim(line, F.lit(sep)), re.escape(sep), -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based field ``index``, or null when the line is shorter."""
    return F.get(fields, index)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def as_int32(text: Column) -> Column:
    """The text as a 32-bit integer, or null when it is not one."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
