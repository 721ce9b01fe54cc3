"""Lookup enrichment against a dimension table, broadcasting it only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20


def fits_broadcast(
    dim: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows and about ``max_bytes`` of string data.

    One aggregate over the table's text columns; every task sends a single row of sums.
    """
    strings = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in dim.schema.fields if isinstance(f.dataType, T.StringType)]
    width = sum(strings[1:], strings[0]) if strings else F.lit(0)
    row = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(width + F.lit(16)).alias("b")).first()
    return row["n"] <= max_rows and (row["b"] or 0) <= max_bytes


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str,
    broadcast: bool | None = None,
) -> DataFrame:
    """Left join ``df`` to ``dim`` on ``on`` (``dim`` unique on it).

    ``broadcast=None`` broadcasts ``dim`` only when ``fits_broadcast`` proves it
    small; otherwise both sides are shuffled on the key (and adaptive execution
    can still switch to a broadcast at run time).
    """
    if broadcast is None:
        broadcast = fits_broadcast(dim)
    return df.join(F.broadcast(dim) if broadcast else dim, on, "left")
