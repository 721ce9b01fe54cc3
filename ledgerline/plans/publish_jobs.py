"""Jobs that publish from streams: settings on a timer, alerts through an action, and the state of a running count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.topics import table_path
from ledgerline.streaming import publishing as P
from ledgerline.streaming.pipelines import token_count_stream
from ledgerline.streaming.runner import StreamLocations


def timed_settings_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings that a timed publisher has sent once it has stopped: each key's newest value."""
    locs = StreamLocations.fresh(spark, "timed_settings_publish")
    writer = P.changed_settings(spark, table_path(data_dir, "kv_changelog"), locs)
    query = P.publish_on_timer(writer, locs)
    query.awaitTermination(1)
    P.flush_and_stop(query, writer, locs)
    return P.published_settings(spark, locs)


def large_invoice_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per invoice whose line amount has ever exceeded 10000, as a user's action received it."""
    locs = StreamLocations.fresh(spark, "large_invoice_alerts")
    P.large_invoice_stream(spark, table_path(data_dir, "invoice_log"), locs, P.alert_files(locs.sink))
    P.write_file(locs.sink, "none.json", b"")
    return spark.read.schema("partition int, offset long, key string, amount double").json(locs.sink)


def token_count_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running token counts, read from the state of their stopped stream."""
    locs = StreamLocations.fresh(spark, "token_count_state")
    token_count_stream(spark, table_path(data_dir, "text_topic"), locs)
    return P.aggregate_state(spark, locs)


PUBLISHED_SETTINGS_SQL = """
SELECT key, arg_max_null(value, ("offset", "partition")) AS value, max("offset") AS "offset" FROM kv_changelog WHERE key IS NOT NULL GROUP BY key
"""

LARGE_INVOICES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value.orderLine.numUnits * value.orderLine.unitPrice AS amount FROM invoice_log),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset") AS n FROM r WHERE amount > 10000 AND NOT isnan(amount))
SELECT "partition", "offset", key, amount FROM l WHERE key IS NULL OR n = 1
"""
