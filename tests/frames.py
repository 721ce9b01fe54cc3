"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "invoice_log",
    "invoice_json",
    "product_catalog",
    "catalog_updates",
    "text_topic",
    "kv_changelog",
    "numeric_topic",
    "outlet_uploads",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return np.datetime64(v).astype("datetime64[us]")
    if isinstance(v, datetime.date):
        return np.datetime64(v, "D").astype("datetime64[us]")
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) for x in rec))

    def sort_key(row):
        return tuple((x is None, str(type(x)), repr(x)) for x in row)

    return sorted(rows, key=sort_key)


def spark_rows(df) -> list[tuple]:
    """Collected rows, with null and NaN kept distinct."""
    return sorted((tuple(_norm_value(x) for x in r) for r in df.collect()), key=_sort_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm_value(x) for x in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def _sort_key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if hasattr(a, "astype") and hasattr(b, "astype"):
        return a == b
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], key_width: int | None = None):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if key_width is not None:
        actual = sorted(actual, key=lambda r: repr(r[:key_width]))
        expected = sorted(expected, key=lambda r: repr(r[:key_width]))
    bad = [(a, e) for a, e in zip(actual, expected) if not _close(a, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
