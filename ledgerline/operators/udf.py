"""Hooks for user-supplied functions: scalar mappers, one-to-many functions and ordered folds.

Scalar and one-to-many functions receive Arrow batches, so Python runs once per
batch, not per row, and null stays distinct from NaN (pandas would merge them).  Folds run
over sorted rows and hold one state at a time; built-in aggregates should be preferred whenever the fold
is a sum, count, min/max or last value, because those combine on the map side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def scalar(fn: Callable[..., pa.Array], return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a ``pyarrow.Array`` function as a vectorised column function (mapper, key selector or predicate)."""
    return F.arrow_udf(fn, return_type)


def flat_map(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch],
    schema: T.StructType | str,
) -> DataFrame:
    """Apply a one-to-many function to each Arrow batch of rows; it may emit any number of rows per input row."""

    def run(batches):
        for batch in batches:
            out = fn(batch)
            yield from (out.to_batches() if isinstance(out, pa.Table) else [out])

    return df.mapInArrow(run, schema)


def ordered_fold(
    df: DataFrame,
    group: str,
    order: list[str],
    value: Column,
    fold: Callable[[Any, Any], Any],
    state_type: str,
    start: DataFrame | None = None,
) -> DataFrame:
    """(group, records, state): ``fold(state, value)`` over each group's values in ``order``, from None or a ``start`` state.

    Rows are dealt out by group and sorted, and stream past the fold, so a task holds one state and a batch of
    rows whatever a group's size; a group's rows do pass through one task, as the fold needs them in turn.  ``start`` takes an
    earlier result, so that a long history can be folded a stretch at a time.
    """
    begun = f"struct<records: long, state: {state_type}>"
    rows = df.select(F.col(group).alias("group"), value.alias("value"), F.struct(*order).alias("place"), F.lit(None).cast(begun).alias("begun"))
    if start is not None:
        known = start.select(F.col(group).alias("group"), F.struct("records", "state").cast(begun).alias("begun"))
        rows = rows.unionByName(known, allowMissingColumns=True)
    ordered = rows.repartition("group").sortWithinPartitions("group", F.col("begun").isNull(), "place").select("group", "value", "begun")
    schema = T.StructType([df.schema[group], *T.StructType.fromDDL(f"records long, state {state_type}").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, current = [], None
        for batch in batches:
            for name, item, earlier in zip(*(batch[c].to_pylist() for c in ("group", "value", "begun"))):
                if current is None or current[0] != name:
                    done += [current] if current else []
                    current = (name, 0, None)
                current = (name, earlier["records"], earlier["state"]) if earlier else (name, current[1] + 1, fold(current[2], item))
            yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in done], arrow)
            done = []
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, current))] if current else [], arrow)

    return ordered.mapInArrow(run, schema)
