"""Topic tables in the message-log layout.

A topic is landed as a Parquet dataset with the columns ``key``, ``value``,
``topic``, ``partition``, ``offset`` and ``timestamp``.  A record is identified
by ``(topic, partition, offset)``; a replay can land the same record twice, and
such copies are equal in every column.  ``distinct_records`` removes them with a
shuffle that includes the record identity, so it spreads evenly whatever the key
skew.
Jobs whose result is idempotent under copies (latest value per key, presence
tests) skip that shuffle.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

RECORD_ID = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class Topic:
    """Where a stream reads or writes a topic: a folder of files, or with ``format="kafka"`` a broker's topic.

    ``options`` go to Spark's reader or writer, such as ``kafka.bootstrap.servers``.
    """

    location: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record identity ``(topic, partition, offset)``.

    Copies of a record are equal in every column, so a plain ``distinct`` over
    the projected columns keeps exactly one row per record.  It plans as a hash
    aggregate (combined on the map side) whatever the column types, where a
    ``dropDuplicates`` on the identity would need a sort-based ``first`` over
    nested values.  Project to the needed columns first: they are all that is
    shuffled.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"record identity columns missing: {missing}")
    return df.distinct()


def replay(
    df: DataFrame,
    starting_offsets: dict[int, int] | None = None,
    ending_offsets: dict[int, int] | None = None,
) -> DataFrame:
    """Bounded backfill of a landed topic between offsets, per partition.

    Offsets are inclusive at the start and exclusive at the end, as with Kafka's
    ``startingOffsets`` / ``endingOffsets``; a missing partition is unbounded on
    that side.  The bounds become Parquet-pushable predicates on
    ``partition``/``offset``.
    """
    cond: Column = F.lit(True)
    if starting_offsets:
        lower = F.lit(True)
        for p, off in starting_offsets.items():
            lower = F.when(F.col("partition") == p, F.col("offset") >= off).otherwise(lower)
        cond = cond & lower
    if ending_offsets:
        upper = F.lit(True)
        for p, off in ending_offsets.items():
            upper = F.when(F.col("partition") == p, F.col("offset") < off).otherwise(upper)
        cond = cond & upper
    return df.filter(cond)


def broker_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """A broker's records, whose key and value are bytes, in the types of ``schema``: text from UTF-8, structs from JSON."""

    def typed(column: T.StructField) -> Column:
        if isinstance(column.dataType, T.StructType):
            return F.from_json(F.col(column.name).cast("string"), column.dataType)
        return F.col(column.name).cast(column.dataType)

    return records.select(*[typed(c).alias(c.name) for c in schema.fields])


def topic_writer(stream: DataFrame, target: str | Topic, value: str) -> DataStreamWriter:
    """A writer of ``stream`` to a topic: all columns to files (exactly once), ``key`` and the ``value`` column to a broker
    (at least once)."""
    target = target if isinstance(target, Topic) else Topic(target)
    if target.format == "kafka":
        records = stream.select("key", F.col(value).alias("value"))
        return records.writeStream.format("kafka").options(**target.options).option("topic", target.location)
    return stream.writeStream.format(target.format).options(**target.options).option("path", target.location)


def read_topic_stream(
    spark: SparkSession,
    source: str | Topic,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a topic as a stream: new files of a folder, or a broker's records.

    A path is a ``Topic`` of Parquet files, normally a folder that receives new
    ones.  A single local file is streamed by watching its folder for that file
    name.  For a broker, ``maxOffsetsPerTrigger`` among the topic's options bounds a batch.
    """
    topic = source if isinstance(source, Topic) else Topic(source)
    if topic.format == "kafka":
        reader = spark.readStream.format("kafka").options(**{"startingOffsets": "earliest", **topic.options})
        return broker_records(reader.option("subscribe", topic.location).load(), schema)
    path = topic.location
    reader = spark.readStream.format(topic.format).options(**topic.options).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).load(os.path.dirname(path))
    return reader.load(path)
