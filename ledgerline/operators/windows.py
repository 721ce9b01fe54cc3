"""Event-time windows over records: tumbling, hopping, and tumbling with a late-data grace.

Window bounds are epoch-aligned and end-exclusive.  Aggregates are built-in
(``sum``/``count``), so Spark combines them on the map side before shuffling on
the window, whatever the key distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordered import DEFAULT_BUCKET_WIDTH, running_aggregate


def windowed(
    df: DataFrame,
    ts: str,
    size: str,
    aggs: list[Column],
    slide: str | None = None,
    key: Column | None = None,
) -> DataFrame:
    """Aggregate per time window (and per ``key`` when given); returns ``window_start``/``window_end``."""
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    groups = [win.alias("_w")] + ([key.alias("key")] if key is not None else [])
    out = df.groupBy(*groups).agg(*aggs)
    cols = (["key"] if key is not None else []) + [
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
    ]
    return out.select(*cols, *[c for c in out.columns if c not in ("_w", "key")])


def with_stream_time(
    df: DataFrame,
    ts: str,
    group_cols: tuple[str, ...] = ("topic", "partition"),
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``stream_time``: the greatest ``ts`` of the group's rows up to and including each row in offset order."""
    return running_aggregate(
        df.withColumn("_tmicros", F.unix_micros(ts)),
        value="_tmicros",
        group_cols=group_cols,
        order_cols=("offset",),
        how="max",
        out="_stream_micros",
        bucket_width=bucket_width,
    ).withColumn("stream_time", F.timestamp_micros("_stream_micros")).drop("_tmicros", "_stream_micros")


def late_flags(df: DataFrame, ts: str, size_seconds: int, grace_seconds: int) -> DataFrame:
    """Flag rows whose tumbling window closed (end + grace ≤ stream time) before they arrived.

    Expects ``stream_time`` from ``with_stream_time``; adds ``window_start``,
    ``window_end`` and ``late``.
    """
    win = F.window(ts, f"{size_seconds} seconds")
    return (
        df.withColumn("_w", win)
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .withColumn(
            "late",
            F.unix_micros("window_end") + F.lit(grace_seconds * 1_000_000) <= F.unix_micros("stream_time"),
        )
        .drop("_w")
    )
