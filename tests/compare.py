"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("text_lines", "edge_lines", "follows", "cell_lines", "saved_outputs")


def data_dir(scale: str) -> str:
    """The table folder of one scale (``sf0.01``) or of the odd-rows copy (``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(type(v).__name__), v if not isinstance(v, float) else 0) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when both row lists hold the same rows (floats within tolerance)."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} != {len(right)}"
    l = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    r = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    for a, b in zip(l, r):
        if len(a) != len(b):
            return f"widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} != {b}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"{a} != {b}"
            elif x != y:
                return f"{a} != {b}"
    return None
