"""Comparison of Spark jobs with their reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = (
    "assay_results",
    "products",
    "approved_limits",
    "result_corrections",
    "lab_export_lines",
    "review_filters",
)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str)) and type(v).__name__ in ("Decimal", "int"):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def multiset(cols: list[str], rows: list[tuple], order: list[str], digits: int) -> Counter:
    idx = [cols.index(c) for c in order]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rows)


def compare(df, base_dir: str, sql: str, digits: int = 9) -> tuple[bool, str]:
    """True when the Spark result and the SQL result hold the same rows,
    with floating-point values equal to the given number of decimals."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    if sorted(s_cols) != sorted(d_cols):
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a = multiset(s_cols, s_rows, s_cols, digits)
    b = multiset(d_cols, d_rows, s_cols, digits)
    if a == b:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, (
        f"spark {len(s_rows)} rows, sql {len(d_rows)} rows; "
        f"{sum((a - b).values())} only in spark e.g. {only_s}; "
        f"{sum((b - a).values())} only in sql e.g. {only_d}"
    )
