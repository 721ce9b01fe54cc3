"""Keyed tables kept as releases, each of which rewrites only the parts that a merge touches.

Rows are dealt to parts by a hash of their key.  A release lists one folder for each part and takes effect when
this list is written, as a single file.  Written folders are never changed: releases share those of untouched
parts, and a merge that stops leaves all earlier releases as they were and can be repeated.  A table has one
writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A part is written by one task, so large tables need enough parts to keep each below some hundred megabytes.
PARTS = 16

_PART = "part_of_key"
_LIST = "release string, part int, folder string, columns string"


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _lists(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(_LIST).parquet(f"{root}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LIST)


def releases(spark: SparkSession, root: str) -> set[str]:
    """The names of all complete releases under ``root``."""
    return {row.release for row in _lists(spark, root).select("release").distinct().collect()}


def _listed(spark: SparkSession, root: str, *names: str) -> list[list[Row]]:
    """The lists of some releases; one that does not exist has no rows."""
    rows = _lists(spark, root).filter(F.col("release").isin(*names)).collect()
    return [[row for row in rows if row.release == name] for name in names]


def _read(spark: SparkSession, listed: list[Row], parts: set[int] | None = None) -> DataFrame:
    if not listed:
        raise ValueError("no such release")
    columns = StructType.fromDDL(listed[0].columns)
    folders = [row.folder for row in listed if row.folder and (parts is None or row.part in parts)]
    return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)


def read_release(spark: SparkSession, root: str, release: str) -> DataFrame:
    """The table as of a release."""
    return _read(spark, *_listed(spark, root, release))


def release_folders(spark: SparkSession, root: str, release: str) -> dict[int, str | None]:
    """The folder that holds each part of a release; a part without rows has none."""
    return {row.part: row.folder for row in _listed(spark, root, release)[0]}


def _publish(rows: DataFrame, root: str, release: str, key: str, folders: dict[int, str | None]) -> None:
    """Write ``rows`` to new folders and list them, with ``folders`` for all other parts, as a release."""
    spark = rows.sparkSession
    written = f"{root}/parts/{uuid.uuid4().hex}"
    rows.withColumn(_PART, _part(key, len(folders))).repartition(_PART).write.partitionBy(_PART).parquet(written)
    files = spark.read.schema(f"{_PART} int").parquet(written).inputFiles()
    filled = {int(file.rsplit(f"/{_PART}=", 1)[1].split("/")[0]) for file in files}
    folders = folders | {part: f"{written}/{_PART}={part}" for part in filled}
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    listed = [(release, part, folder, columns) for part, folder in folders.items()]
    spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("append").parquet(f"{root}/releases")


def first_release(rows: DataFrame, root: str, release: str, key: str, parts: int = PARTS) -> None:
    """Write a whole table as the first release under ``root``."""
    if releases(rows.sparkSession, root):
        raise ValueError(f"{root} has releases")
    _publish(rows, root, release, key, dict.fromkeys(range(parts)))


def merge_release(
    spark: SparkSession, root: str, before: str, release: str, key: str, changes: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> None:
    """Write the release that follows ``before``.

    ``merge`` gets the rows of every part that a key of ``changes`` belongs to and returns them with the changes
    applied; it may add, alter and remove rows of these keys only.  All other parts keep their files.
    """
    listed, present = _listed(spark, root, before, release)
    if present:
        raise ValueError(f"release {release} exists in {root}")
    touched = {part for (part,) in changes.select(_part(key, len(listed))).distinct().collect()} if listed else set()
    merged = merge(_read(spark, listed, touched))
    _publish(merged, root, release, key, {row.part: None if row.part in touched else row.folder for row in listed})


def differing_parts(spark: SparkSession, root: str, before: str, after: str) -> tuple[DataFrame, DataFrame]:
    """The rows of both releases in the parts that do not share their files; all other rows are equal."""
    old, new = _listed(spark, root, before, after)
    parts = {row.part for row in new} - {part for part, _ in {(r.part, r.folder) for r in old} & {(r.part, r.folder) for r in new}}
    return _read(spark, old, parts), _read(spark, new, parts)
