"""Record-at-a-time operators: predicates, tier routing and bag union.

All of them are narrow transformations (no shuffle); Catalyst fuses them into
one whole-stage-codegen span with the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is true (null counts as false)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def keep_not(df: DataFrame, predicate: Column) -> DataFrame:
    """The exact complement of ``keep``: rows where the predicate is false or null."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def route(df: DataFrame, predicates: list[Column], name: str = "branch") -> DataFrame:
    """Tag each row with the index of the first predicate it satisfies; rows matching none are dropped.

    One pass computes the branch of every row, so writing with
    ``partitionBy(name)`` lands each branch in its own output without
    re-reading the input once per branch.
    """
    idx = None
    for i, p in enumerate(predicates):
        idx = F.when(F.coalesce(p, F.lit(False)), F.lit(i)) if idx is None else idx.when(F.coalesce(p, F.lit(False)), F.lit(i))
    return df.withColumn(name, idx.cast("int")).filter(F.col(name).isNotNull())


def branch_outputs(routed: DataFrame, count: int, name: str = "branch") -> list[DataFrame]:
    """The routed rows split into one DataFrame per branch index."""
    return [routed.filter(F.col(name) == i) for i in range(count)]


def merge(*streams: DataFrame) -> DataFrame:
    """Bag union by column name: every row of every input, nothing deduplicated."""
    return reduce(lambda a, b: a.unionByName(b), streams)


def fan_out(df: DataFrame, rows: list[dict[str, Column]], keep_cols: list[str], seq: str = "seq") -> DataFrame:
    """Emit several rows per input row, one per entry of ``rows``, numbered by ``seq``.

    Each entry maps output column names to expressions over the input row, so a
    one-to-many mapping stays a single ``posexplode`` over an array of structs
    inside the JVM.
    """
    structs = F.array(*[F.struct(*[expr.alias(k) for k, expr in r.items()]) for r in rows])
    return df.select(*keep_cols, F.posexplode(structs).alias(seq, "_row")).select(
        *keep_cols, F.col(seq).cast("int").alias(seq), "_row.*"
    )


def peek(df: DataFrame, name: str, *metrics: Column):
    """Pass rows through unchanged while collecting aggregate ``metrics`` as a side observation.

    Returns ``(df, observation)``; the observation's ``get`` holds the metrics
    once an action has run on the returned DataFrame.  The metrics are
    aggregated per task and merged, adding no shuffle.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def for_each(df: DataFrame, fn) -> None:
    """Terminal action: call ``fn(row)`` once per row, inside the tasks that hold the rows."""

    def run(rows):
        for row in rows:
            fn(row)

    df.foreachPartition(run)
