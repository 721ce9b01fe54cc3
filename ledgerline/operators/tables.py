"""Changelog tables: latest value per key, compaction, upserts, merges and trimming.

A changelog's table is each key's last record in record order; a null value is a
delete.  ``last_per_key`` is a ``max_by`` aggregate, which Spark combines on the
map side, so a key that holds a large share of the records still leaves each
map task as a single partial row.  Copies of a record are identical, so these
operators need no separate deduplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordered import running_aggregate

RECORD_ORDER = ("offset", "partition")


def last_per_key(
    df: DataFrame,
    keep_cols: list[str],
    key_cols: tuple[str, ...] = ("key",),
    order_cols: tuple[str, ...] = RECORD_ORDER,
) -> DataFrame:
    """Each key's last record by ``order_cols``; ``keep_cols`` are copied from it (tombstones included)."""
    rec = F.struct(*[F.col(c) for c in keep_cols])
    order = F.struct(*[F.col(c) for c in order_cols])
    return df.groupBy(*key_cols).agg(F.max_by(rec, order).alias("_last")).select(*key_cols, "_last.*")


def first_per_key(
    df: DataFrame,
    keep_cols: list[str],
    key_cols: tuple[str, ...] = ("key",),
    order_cols: tuple[str, ...] = RECORD_ORDER,
) -> DataFrame:
    """Each key's first record by ``order_cols``."""
    rec = F.struct(*[F.col(c) for c in keep_cols])
    order = F.struct(*[F.col(c) for c in order_cols])
    return df.groupBy(*key_cols).agg(F.min_by(rec, order).alias("_first")).select(*key_cols, "_first.*")


def latest_table(df: DataFrame, keep_cols: list[str], key: str = "key", value: str = "value") -> DataFrame:
    """The table of a changelog: keys whose last record is not a delete, with that record's columns.

    Null keys are ignored.  A later value after a delete re-inserts the key.
    """
    cols = list(dict.fromkeys([value, *keep_cols]))
    last = last_per_key(df.filter(F.col(key).isNotNull()), cols, (key,))
    return last.filter(F.col(value).isNotNull()).select(key, *keep_cols)


def compact(df: DataFrame, key: str = "key") -> DataFrame:
    """Compaction: each non-null key's last record with all its columns, delete markers kept."""
    cols = [c for c in df.columns if c != key]
    return last_per_key(df.filter(F.col(key).isNotNull()), cols, (key,)).select(key, *cols)


def upsert(
    base: DataFrame,
    changes: DataFrame,
    base_key: str,
    value_col: str,
    change_value: str = "value",
    change_key: str = "key",
    stamp_col: str | None = None,
) -> DataFrame:
    """Apply a changelog to a keyed table: per changed key the last change overwrites ``value_col``,
    a null change deletes, new keys are inserted.  Other base columns are kept (null for inserts).

    The changes are reduced to one row per key first (map-side combined).  They are
    always the side that Spark can broadcast, so few changes leave the base unshuffled.
    """
    last = last_per_key(
        changes.filter(F.col(change_key).isNotNull()), [change_value, "timestamp"], (change_key,)
    ).select(
        F.col(change_key).alias(base_key),
        F.lit(True).alias("_changed"),
        F.col(change_value).alias("_new"),
        F.col("timestamp").alias("_ts"),
    )
    known = base.select(base_key).join(last.select(base_key), base_key, "left_semi")
    new = last.join(known, base_key, "left_anti")
    joined = base.join(last, base_key, "left").unionByName(new, allowMissingColumns=True)
    out_cols = []
    for c in base.columns:
        if c == base_key:
            out_cols.append(F.col(c))
        elif c == value_col:
            out_cols.append(F.when(F.col("_changed"), F.col("_new")).otherwise(F.col(c)).alias(c))
        elif c == stamp_col:
            out_cols.append(F.when(F.col("_changed"), F.col("_ts")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    keep_row = F.coalesce(~F.col("_changed"), F.lit(True)) | F.col("_new").isNotNull()
    return joined.filter(keep_row).select(*out_cols)


def insert_if_absent(
    base: DataFrame,
    changes: DataFrame,
    base_key: str,
    value_col: str,
    change_value: str = "value",
    change_key: str = "key",
) -> DataFrame:
    """Insert-only merge: base rows kept as they are (``source`` 'catalog'); a changed key missing from
    the base is added once with its first non-null value (``source`` 'update')."""
    first = first_per_key(
        changes.filter(F.col(change_key).isNotNull() & F.col(change_value).isNotNull()), [change_value], (change_key,)
    ).select(F.col(change_key).alias(base_key), F.col(change_value).alias(value_col))
    added = first.join(base.select(base_key), base_key, "left_anti").withColumn("source", F.lit("update"))
    kept = base.select(base_key, value_col).withColumn("source", F.lit("catalog"))
    return kept.unionByName(added)


def coalesce_updates(df: DataFrame, interval_seconds: int, key: str = "key", value: str = "value") -> DataFrame:
    """Per key and epoch-aligned interval of the record time, the key's last update in that interval.

    This is what a write cache flushed once per interval would emit.
    """
    interval = F.window("timestamp", f"{interval_seconds} seconds")["start"]
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("interval_start", interval)
        .transform(lambda d: last_per_key(d, [value, "offset"], (key, "interval_start")))
        .select(key, "interval_start", value, "offset")
    )


def trim_by_age_and_size(
    df: DataFrame,
    max_age: str,
    max_bytes: int,
    size: Column,
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Retention: keep records no older than ``max_age`` before the newest record time, then per
    topic partition keep the newest records while their running size stays within ``max_bytes``.

    The newest time is a scalar subquery.  The newest-first running size is an
    ordered scan bucketed by offset, so one topic partition never has to fit in
    one task.
    """
    newest = df.select(F.max("timestamp")).scalar()
    aged = df.filter(F.col("timestamp") >= newest - F.expr(f"INTERVAL {max_age}"))
    scanned = running_aggregate(
        aged.withColumn("_size", size),
        value="_size",
        group_cols=("topic", "partition"),
        order_cols=("offset",),
        descending=True,
        how="sum",
        out="_running_size",
        bucket_width=bucket_width,
    )
    return scanned.filter(F.col("_running_size") <= F.lit(max_bytes)).drop("_size", "_running_size")
