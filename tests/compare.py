"""Row comparison of a Spark result with a DuckDB result of the same SQL meaning."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["mock_data", "mock_csv", "star_facts", "star_customers", "star_sellers",
          "star_products", "star_stores", "star_suppliers"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _canon(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (Decimal, float, int)):
        return float(v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def same_rows(spark_rows, duck_rows, rel=1e-9, abs_=1e-9) -> tuple[bool, str]:
    """Compare as multisets; numbers compare as floats with a small tolerance."""
    a = sorted((tuple(_canon(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_canon(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"width {x} vs {y}"
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if not math.isclose(u, w, rel_tol=rel, abs_tol=abs_):
                    return False, f"{x} != {y}"
            elif u != w:
                return False, f"{x} != {y}"
    return True, ""
