"""As-of joins: each record with the entry of a history that was valid at the record's time.

Records and entries are laid on one time line per key and cut into time buckets, each scanned in a task of its
own; a bucket takes over the last entry of the buckets before it.  A key that holds a large share of the
records is thus split, and no record meets more than one entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LINE = ["_key", "_bucket"]


def _bucketed(at: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")


def entry_at(records: DataFrame, history: DataFrame, key: Column, at: Column, bucket_seconds: int = 86_400) -> DataFrame:
    """``records`` with ``entry``, the last row of ``history`` for their key to start at or before ``at``; null if there is none.

    ``history`` (key, entry) has structs whose first field is the start, and whose further fields decide
    between equal starts: the greatest wins.  A null key or time has no entry.
    """
    start = history.schema["entry"].dataType.names[0]
    entries = history.select(
        F.col("key").alias("_key"), _bucketed(F.col("entry")[start], bucket_seconds), F.col("entry")[start].alias("_at"), "entry"
    )
    asked = records.select(
        key.alias("_key"), _bucketed(at, bucket_seconds), at.alias("_at"), F.struct(*records.columns).alias("_record")
    )
    line = asked.unionByName(entries, allowMissingColumns=True).repartition(*_LINE)
    # Entries come before the records of the same time.
    upto = Window.partitionBy(*_LINE).orderBy("_at", F.col("_record").isNotNull(), "entry").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = line.groupBy(*_LINE).agg(F.max("entry").alias("_last")).select(*_LINE, F.max("_last").over(before).alias("_carried"))
    scanned = line.withColumn("_own", F.last("entry", ignorenulls=True).over(upto)).where(F.col("_record").isNotNull())
    return scanned.drop("entry").join(carried, _LINE, "left").select("_record.*", F.coalesce("_own", "_carried").alias("entry"))


def with_end(history: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """``history`` (key, entry) with ``valid_to``, when the key's next entry starts; null for the last one."""
    start = history.schema["entry"].dataType.names[0]
    line = history.select(F.col("key").alias("_key"), _bucketed(F.col("entry")[start], bucket_seconds), "entry").repartition(*_LINE)
    after = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(1, Window.unboundedFollowing)
    following = line.groupBy(*_LINE).agg(F.min("entry").alias("_first")).select(*_LINE, F.min("_first").over(after).alias("_following"))
    scanned = line.withColumn("_next", F.lead("entry").over(Window.partitionBy(*_LINE).orderBy("entry")))
    return scanned.join(following, _LINE, "left").select(
        F.col("_key").alias("key"), "entry", F.coalesce("_next", "_following")[start].alias("valid_to")
    )
