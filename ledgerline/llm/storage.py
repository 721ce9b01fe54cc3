"""Intermediate results written to shared storage, so that later steps know their size and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import new_location


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to a fresh folder of the checkpoint root and read back.

    Spark then plans with the real size: a small table is broadcast, a large one is not.
    """
    path = new_location(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
