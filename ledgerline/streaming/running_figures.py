"""Reports kept up to date while their topic is read as a stream.

Each batch publishes the figures it has changed, and a figure's current value is that of its last
batch.  Windows are never closed, so late records still count and the figures do not depend on how the
input is split; replayed copies of a record count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import bill_date_problem
from ledgerline.operators.json_codec import classify_and_parse
from ledgerline.plans.common import pruned_value, with_bill_time
from ledgerline.plans.invoice_aggregates import revenue_windows, unit_totals, unit_windows
from ledgerline.plans.invoice_io import described
from ledgerline.plans.raw_topics import QUARANTINE_COLUMNS, text_key
from ledgerline.schemas import INVOICE_TOPIC, RAW_TOPIC
from ledgerline.sources.topics import RECORD_ID, Topic, read_topic_stream, topic_writer
from ledgerline.streaming.pipelines import land_invalid_bill_dates
from ledgerline.streaming.runner import (
    StreamLocations,
    batch_writer,
    dedup_records,
    latest_updates,
    read_sink,
    run_available,
    use_rocksdb_state,
)

_WINDOW = "key string, window_start timestamp, window_end timestamp"
_WINDOW_KEY = ["key", "window_start", "window_end"]


def _invoices(spark: SparkSession, source: str | Topic, fields: list[str], max_files_per_trigger: int | None) -> DataFrame:
    """The stream's distinct invoices, cut down to ``fields``."""
    records = read_topic_stream(spark, source, INVOICE_TOPIC, max_files_per_trigger).filter(F.col("value").isNotNull())
    return dedup_records(records.select(*RECORD_ID, "key", pruned_value(fields).alias("value")))


def _publish(figures: DataFrame, locs: StreamLocations) -> None:
    run_available(figures.writeStream.outputMode("update").foreachBatch(batch_writer(locs.sink)), locs.checkpoint)


def revenue_per_unit_stream(
    spark: SparkSession, source: str | Topic, locs: StreamLocations, max_files_per_trigger: int | None = None
) -> None:
    """Running global units, revenue and revenue per unit."""
    use_rocksdb_state(spark)
    _publish(unit_totals(_invoices(spark, source, ["quantite", "total"], max_files_per_trigger)), locs)


def latest_unit_totals(spark: SparkSession, locs: StreamLocations) -> DataFrame:
    return latest_updates(spark, locs.sink, ["key"], "key string, units long, revenue double, per_unit double")


def hopping_revenue_stream(
    spark: SparkSession,
    source: str | Topic,
    locs: StreamLocations,
    size: str = "15 seconds",
    slide: str = "3 seconds",
    max_files_per_trigger: int | None = None,
) -> None:
    """Running revenue per window of billing time; records without a valid billing date go to the quarantine."""
    use_rocksdb_state(spark)
    land_invalid_bill_dates(spark, source, locs, max_files_per_trigger)
    billed = with_bill_time(_invoices(spark, source, ["total", "orderLine.billDate"], max_files_per_trigger))
    _publish(revenue_windows(billed.filter(F.col("event_time").isNotNull()), "event_time", size, slide), locs)


def latest_revenue_windows(spark: SparkSession, locs: StreamLocations) -> DataFrame:
    return latest_updates(spark, locs.sink, _WINDOW_KEY, f"{_WINDOW}, revenue double, records long")


def unit_average_stream(
    spark: SparkSession, source: str | Topic, locs: StreamLocations, max_files_per_trigger: int | None = None
) -> None:
    """Running units, revenue and revenue per unit per 10 seconds of billing time, from raw JSON payloads.

    Payloads that strict ingest rejects, and invoices without a valid billing date, go to the quarantine
    with their bytes and the reason.
    """
    use_rocksdb_state(spark)
    raw = dedup_records(read_topic_stream(spark, source, RAW_TOPIC, max_files_per_trigger))
    row = F.struct(
        "partition", "offset", text_key().alias("key"), F.col("value").alias("raw"), "tombstone", "quantite", "total", "billDate",
        F.coalesce("reason", bill_date_problem(F.col("billDate"))).alias("reason"),
    )
    # Filters on a generator's output stay above it; below, each of them would repeat the whole parse.
    checked = classify_and_parse(raw, "value").select(F.inline_outer(F.array(row))).filter(~F.col("tombstone"))
    rejected = checked.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    run_available(rejected.writeStream.foreachBatch(batch_writer(locs.rejected.sink)), locs.rejected.checkpoint)
    invoices = checked.filter(F.col("reason").isNull()).select(
        F.struct("quantite", "total", F.struct("billDate").alias("orderLine")).alias("value")
    )
    _publish(unit_windows(with_bill_time(invoices)), locs)


def latest_unit_windows(spark: SparkSession, locs: StreamLocations) -> DataFrame:
    figures = "records long, units long, revenue double, per_unit double"
    return latest_updates(spark, locs.sink, _WINDOW_KEY, f"{_WINDOW}, {figures}")


def rejected_payloads(spark: SparkSession, locs: StreamLocations) -> DataFrame:
    """The quarantine of ``unit_average_stream``."""
    schema = "partition int, offset long, key string, reason string, raw binary, batch_id int"
    return read_sink(spark, locs.rejected.sink, schema).select(*QUARANTINE_COLUMNS)


def description_stream(
    spark: SparkSession,
    source: str | Topic,
    catalog: DataFrame,
    locs: StreamLocations,
    target: Topic | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Relay every invoice with its product's catalog description to ``target``, by default the sink folder."""
    use_rocksdb_state(spark)
    invoices = _invoices(spark, source, ["orderLine.productId"], max_files_per_trigger)
    run_available(topic_writer(described(invoices, catalog), target or locs.sink, "description"), locs.checkpoint)
