"""Streams that publish: on a timer, through a user's own action, and from the state of a running aggregate."""

from __future__ import annotations

import json
import posixpath
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import Any

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

from ledgerline.functions.invoice import is_real_number, line_amount
from ledgerline.schemas import INVOICE_TOPIC, TEXT_TOPIC
from ledgerline.sources.topics import RECORD_ID, Topic, read_topic_stream
from ledgerline.streaming.keyed_state import STATE_GROUPS
from ledgerline.streaming.runner import StreamLocations, batch_writer, dedup_records, latest_updates, run_available, use_rocksdb_state


def changed_settings(spark: SparkSession, source: str | Topic, locs: StreamLocations, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """A writer that publishes each changed key once per batch, with its newest value; null deletes."""
    use_rocksdb_state(spark)
    records = read_topic_stream(spark, source, TEXT_TOPIC, max_files_per_trigger).filter(F.col("key").isNotNull())
    newest = records.groupBy("key").agg(F.max_by(F.struct("value", "offset"), F.struct("offset", "partition")).alias("newest"))
    return newest.select("key", "newest.*").writeStream.outputMode("update").foreachBatch(batch_writer(locs.sink))


def publish_on_timer(writer: DataStreamWriter, locs: StreamLocations, interval: str = "10 seconds") -> StreamingQuery:
    """Start publishing: a batch, and with it a flush, every ``interval`` of clock time."""
    return writer.option("checkpointLocation", locs.checkpoint).trigger(processingTime=interval).start()


def flush_and_stop(query: StreamingQuery, writer: DataStreamWriter, locs: StreamLocations) -> None:
    """Stop a timed query and publish what has arrived since its last flush.

    A flush that the stop cuts short is done again under the same batch, so it neither loses nor repeats a key.
    """
    query.stop()
    if query.exception() is not None:
        raise query.exception()
    run_available(writer, locs.checkpoint)


def published_settings(spark: SparkSession, locs: StreamLocations) -> DataFrame:
    """What the target holds for each key: the value and offset published last, deletes included."""
    return latest_updates(spark, locs.sink, ["key"], "key string, value string, offset long")


class _FirstOfKey(StatefulProcessor):
    """The first row of every key by offset, once and for all; rows without a key all pass."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getMapState("first", "key string", "offset long")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        found = defaultdict(list)
        for r in rows:
            found[r.key].append(r)
        for row in found.pop(None, []):
            yield _ALERT(*row[:4])
        for name, own in found.items():
            if not self.first.containsKey((name,)):
                first = min(own, key=lambda r: r.offset)
                self.first.updateValue((name,), (first.offset,))
                yield _ALERT(*first[:4])

    def close(self) -> None:
        pass


_ALERT = Row("partition", "offset", "key", "amount")


class OncePerEpoch:
    """A writer for ``foreach`` that hands each partition's rows of an epoch to a user's ``action``, once.

    ``action(name, rows)`` gets up to ``most`` rows at a time, under a name that is the same if the epoch has to be repeated.
    A partition is marked in the shared folder ``marks`` when its action is through, and a repeated epoch passes
    over it.  If an action fails halfway, its partition is tried again with the same names.
    """

    def __init__(self, action: Callable[[str, list[Row]], None], marks: str, most: int = 1000):
        self.action, self.marks, self.most = action, marks, most

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.name, self.rows, self.handed = f"{epoch_id}-{partition_id}", [], 0
        store, path = fs.FileSystem.from_uri(self.marks)
        return store.get_file_info(posixpath.join(path, self.name)).type == fs.FileType.NotFound

    def process(self, row: Row) -> None:
        self.rows.append(row)
        if len(self.rows) == self.most:
            self._hand_over()

    def close(self, error: Exception | None) -> None:
        if error is None and (self.rows or self.handed):
            self._hand_over()
            write_file(self.marks, self.name, b"")

    def _hand_over(self) -> None:
        if self.rows:
            self.action(f"{self.name}-{self.handed}", self.rows)
        self.rows, self.handed = [], self.handed + 1


def write_file(folder: str, name: str, content: bytes) -> None:
    """Write a small file to a folder on any storage that PyArrow can open; the same name is overwritten."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    with store.open_output_stream(posixpath.join(path, name)) as out:
        out.write(content)


def alert_files(folder: str) -> Callable[[str, list[Row]], None]:
    """An action that writes alerts as lines of JSON."""
    return lambda name, rows: write_file(folder, f"{name}.json", "\n".join(json.dumps(r.asDict()) for r in rows).encode())


def large_invoice_stream(
    spark: SparkSession,
    source: str | Topic,
    locs: StreamLocations,
    action: Callable[[str, list[Row]], None],
    above: float = 10_000.0,
    max_files_per_trigger: int | None = None,
) -> None:
    """Hand every invoice to ``action`` when its line amount first exceeds ``above``, and never again."""
    use_rocksdb_state(spark)
    amount = line_amount()
    records = read_topic_stream(spark, source, INVOICE_TOPIC, max_files_per_trigger).filter(is_real_number(amount) & (amount > above))
    large = dedup_records(records.select(*RECORD_ID, "key", amount.alias("amount"))).drop("topic")
    grouped = large.withColumn("state_group", F.pmod(F.xxhash64("key"), F.lit(STATE_GROUPS))).groupBy("state_group")
    alerts = grouped.transformWithState(_FirstOfKey(), "partition int, offset long, key string, amount double", "Append", "None")
    run_available(alerts.writeStream.foreach(OncePerEpoch(action, f"{locs.sink}_marks")), locs.checkpoint)


def aggregate_state(spark: SparkSession, locs: StreamLocations, batch_id: int | None = None) -> DataFrame:
    """The groups and buffers of a stopped stream's aggregate, as they were after ``batch_id`` or the last batch."""
    operators = spark.read.format("state-metadata").load(locs.checkpoint)
    operator = operators.filter(F.col("operatorName") == "stateStoreSave").first()["operatorId"]
    reader = spark.read.format("statestore").option("operatorId", operator)
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(locs.checkpoint).select("key.*", "value.*")
