"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb

TABLES = ["access_log", "corpus_files", "customer_rows", "order_rows", "train_points",
          "query_points", "customer_changes"]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'") if _has_tz(con) else None
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _has_tz(con) -> bool:
    try:
        con.sql("SET TimeZone = 'UTC'")
        return True
    except Exception:
        return False


def _norm(v):
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple("" if v is None else repr(v) if not isinstance(v, float) else f"{v:.9g}"
                 for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def mismatches(spark_df, root: str, sql: str) -> list[str]:
    """Differences between the Spark rows and the statement's rows, as messages."""
    cols, expected = duck(root, sql)
    if list(spark_df.columns) != list(cols):
        return [f"columns {spark_df.columns} != {cols}"]
    got = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_key)
    want = sorted((_norm(tuple(r)) for r in expected), key=_key)
    if len(got) != len(want):
        return [f"{len(got)} rows != {len(want)} rows"]
    bad = [f"{g} != {w}" for g, w in zip(got, want) if not _close(g, w)]
    return bad[:5]
