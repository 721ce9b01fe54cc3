"""Jobs over the invoices that outlets upload, often late and sometimes twice, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.topics import table_path
from ledgerline.streaming import uploads as U
from ledgerline.streaming.runner import StreamLocations


def session_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice key's activity sessions as they change, record by record."""
    locs = StreamLocations.fresh(spark, "session_updates")
    U.session_updates_stream(spark, table_path(data_dir, "outlet_uploads"), locs)
    return U.session_changes(spark, locs)


def late_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploads that came too late for their revenue window, with the window that they missed."""
    locs = StreamLocations.fresh(spark, "late_upload_records")
    U.late_records_stream(spark, table_path(data_dir, "outlet_uploads"), locs)
    return U.judged_records(spark, locs, late=True)


def streaming_upload_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day of sale, each sale counted once however late or often it is sent."""
    locs = StreamLocations.fresh(spark, "streaming_upload_revenue")
    U.sale_day_stream(spark, table_path(data_dir, "outlet_uploads"), locs)
    return U.sale_days(spark, locs)


_UPLOADS = """WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM outlet_uploads WHERE value IS NOT NULL)"""

LATE_UPLOADS_SQL = (
    _UPLOADS
    + """, t AS (SELECT *, time_bucket(INTERVAL 15 seconds, "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w,
            max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset") AS stream_time FROM r)
SELECT "partition", "offset", key, "timestamp", w AS window_start, w + INTERVAL 15 seconds AS window_end, stream_time, value.total AS total
FROM t WHERE w + INTERVAL 24 hours <= stream_time"""
)

UPLOAD_REVENUE_SQL = (
    _UPLOADS
    + """, s AS (SELECT "timestamp"::DATE AS sale_day, count(*) AS n, any_value(value.total) AS total
            FROM r GROUP BY key, "timestamp", value)
SELECT sale_day, count(*) AS records, (sum(n) - count(*))::BIGINT AS resends, sum(coalesce(total, 0)) AS revenue FROM s GROUP BY 1"""
)
