"""Streams over records that arrive late or again: live sessions, records too late for their window, and revenue by day of sale."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ledgerline.operators.ordered import running_aggregate
from ledgerline.schemas import INVOICE_TOPIC
from ledgerline.sources.topics import RECORD_ID, Topic, read_topic_stream
from ledgerline.streaming.keyed_state import STATE_GROUPS
from ledgerline.streaming.runner import (
    StreamLocations,
    batch_writer,
    dedup_records,
    latest_updates,
    read_sink,
    run_available,
    use_rocksdb_state,
)

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND
_CHANGE = Row("key", "offset", "first", "last", "op", "records")


class _Sessions(StatefulProcessor):
    """The current sessions of a group's keys, kept by day so that a record reads only those near its time."""

    def __init__(self, gap: int):
        self.gap = gap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getMapState("days", "key string, day int", "sessions array<struct<first: long, last: long, records: long>>")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        taken = defaultdict(list)
        for r in rows:
            taken[r.key].append((r.offset, r.at))
        for name, records in taken.items():
            days: dict[int, set] = {}
            for offset, at in sorted(records):
                yield from self._take(name, offset, at, days)
            for day, sessions in days.items():
                self.days.updateValue((name, day), (sorted(sessions),))

    def _take(self, key: str, offset: int, at: int, days: dict[int, set]) -> Iterator[Row]:
        def held(first: int, last: int) -> Iterator[set]:
            """The sessions of all days from ``first`` to ``last``; one that spans days is held by each."""
            for day in range(first // _DAY, last // _DAY + 1):
                if day not in days:
                    state = self.days.getValue((key, day))
                    days[day] = {tuple(s) for s in state[0]} if state else set()
                yield days[day]

        near = set().union(*held(at - self.gap, at + self.gap))
        joined = [s for s in near if s[0] <= at + self.gap and s[1] >= at - self.gap]
        whole = (min([at, *(s[0] for s in joined)]), max([at, *(s[1] for s in joined)]), 1 + sum(s[2] for s in joined))
        for session in joined:
            for day in held(*session[:2]):
                day.discard(session)
            if session[:2] != whole[:2]:
                yield _CHANGE(key, offset, *session[:2], "delete", None)
        for day in held(*whole[:2]):
            day.add(whole)
        yield _CHANGE(key, offset, *whole[:2], "put", whole[2])

    def close(self) -> None:
        pass


def session_updates_stream(
    spark: SparkSession, source: str | Topic, locs: StreamLocations, gap_seconds: int = 15, max_files_per_trigger: int | None = None
) -> None:
    """Every record's updated session, and a delete for each session that it replaces, landed per batch.

    Records of a key are taken in the order of their offsets; exactly the gap still joins.
    """
    use_rocksdb_state(spark)
    records = read_topic_stream(spark, source, INVOICE_TOPIC, max_files_per_trigger).filter(F.col("value").isNotNull() & F.col("key").isNotNull())
    slim = dedup_records(records.select(*RECORD_ID, "key", F.unix_micros("timestamp").alias("at")))
    grouped = slim.select("key", "offset", "at", F.pmod(F.xxhash64("key"), F.lit(STATE_GROUPS)).alias("state_group")).groupBy("state_group")
    fields = "key string, offset long, first long, last long, op string, records long"
    changes = grouped.transformWithState(_Sessions(gap_seconds * _SECOND), fields, "Append", "None").select(
        "key", "offset", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), "op", "records"
    )
    run_available(changes.writeStream.foreachBatch(batch_writer(locs.sink)), locs.checkpoint)


def session_changes(spark: SparkSession, locs: StreamLocations) -> DataFrame:
    schema = "key string, offset long, session_start timestamp, session_end timestamp, op string, records long"
    return read_sink(spark, locs.sink, f"{schema}, batch_id int").drop("batch_id")


_CLOCK = "partition int, latest timestamp"
_JUDGED = (
    "partition int, offset long, key string, timestamp timestamp, window_start timestamp, window_end timestamp, "
    "stream_time timestamp, total double"
)


def late_records_stream(
    spark: SparkSession,
    source: str | Topic,
    locs: StreamLocations,
    size: str = "15 seconds",
    grace: str = "86385 seconds",
    max_files_per_trigger: int | None = None,
) -> None:
    """Records on time and records too late for their window, landed per batch in outputs of their own.

    Each topic partition has a clock, the latest time among its records so far.  A record is late when its window's
    end plus ``grace`` is not after that clock.  A batch finds running clocks in buckets of offsets and goes on
    from where the batch before it stopped, which is one row for each partition.
    """
    use_rocksdb_state(spark)
    records = read_topic_stream(spark, source, INVOICE_TOPIC, max_files_per_trigger).filter(F.col("value").isNotNull())
    slim = dedup_records(records.select(*RECORD_ID, "key", "timestamp", F.col("value.total").alias("total")))

    def judge(batch: DataFrame, batch_id: int) -> None:
        session, landed = batch.sparkSession, f"{locs.sink}/landed/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(landed)
        clock = read_sink(session, f"{locs.sink}/clock/batch_id={batch_id - 1}", _CLOCK)
        timed = running_aggregate(session.read.parquet(landed), "timestamp", ("partition",), ("offset",), how="max", out="running")
        window = F.window("timestamp", size)
        judged = timed.join(F.broadcast(clock), "partition", "left").select(
            "partition", "offset", "key", "timestamp", window["start"].alias("window_start"), window["end"].alias("window_end"),
            F.greatest("running", "latest").alias("stream_time"), "total",
        )
        late = F.col("window_end") + F.expr(f"INTERVAL {grace}") <= F.col("stream_time")
        path = f"{locs.sink}/judged/batch_id={batch_id}"
        judged.withColumn("late", late).write.mode("overwrite").partitionBy("late").parquet(path)
        seen = session.read.parquet(landed).select("partition", F.col("timestamp").alias("latest")).unionByName(clock)
        seen.groupBy("partition").agg(F.max("latest").alias("latest")).write.mode("overwrite").parquet(f"{locs.sink}/clock/batch_id={batch_id}")

    run_available(slim.writeStream.foreachBatch(judge), locs.checkpoint)


def judged_records(spark: SparkSession, locs: StreamLocations, late: bool) -> DataFrame:
    """The records on time, or the late ones with the window that each missed."""
    found = read_sink(spark, f"{locs.sink}/judged", f"{_JUDGED}, batch_id int, late boolean")
    return found.filter(F.col("late") == late).drop("late", "batch_id")


def sale_day_stream(spark: SparkSession, source: str | Topic, locs: StreamLocations, max_files_per_trigger: int | None = None) -> None:
    """Running records and revenue per day of sale, each sale counted once however often it is sent.

    Records are the same sale if key, time and the whole value are equal.  All landed records are counted by a
    query of its own, with the figures beside those of the sales.
    """
    use_rocksdb_state(spark)
    day = F.to_date("timestamp").alias("sale_day")
    records = dedup_records(read_topic_stream(spark, source, INVOICE_TOPIC, max_files_per_trigger).filter(F.col("value").isNotNull()))
    total = F.coalesce("value.total", F.lit(0.0))
    # The digest tells null from any text, and all NaN are one.
    sale = F.sha2(F.to_json(F.struct("key", F.unix_micros("timestamp"), "value"), {"ignoreNullFields": "false"}), 256)
    sales = records.select(day, total.alias("total"), sale.alias("sale")).dropDuplicates(["sale"])
    figures = sales.groupBy("sale_day").agg(F.count(F.lit(1)).alias("records"), F.sum("total").alias("revenue"))
    landed = records.select(day).groupBy("sale_day").agg(F.count(F.lit(1)).alias("landed"))
    for frame, part in ((figures, "sales"), (landed, "landed")):
        writer = frame.writeStream.outputMode("update").foreachBatch(batch_writer(f"{locs.sink}/{part}"))
        run_available(writer, f"{locs.checkpoint}_{part}")


def sale_days(spark: SparkSession, locs: StreamLocations) -> DataFrame:
    """Per day of sale, its sales, how many records were sent again, and its revenue."""
    sales = latest_updates(spark, f"{locs.sink}/sales", ["sale_day"], "sale_day date, records long, revenue double")
    landed = latest_updates(spark, f"{locs.sink}/landed", ["sale_day"], "sale_day date, landed long")
    return sales.join(landed, "sale_day").select("sale_day", "records", (F.col("landed") - F.col("records")).alias("resends"), "revenue")
