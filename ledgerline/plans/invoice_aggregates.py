"""Invoice aggregates: groupings, global totals, event-time windows, sessions and ordered totals.

Every job deduplicates records once (a shuffle on the record identity, even
under key skew), then aggregates with built-in functions that Spark combines on
the map side, so a hot invoice or product never concentrates raw rows in one
task.  Ordered results (running totals, stream time, sessions) use the bucketed
scans of ``ledgerline.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.invoice import amount_tier, is_real_number, line_amount, zero_if_null
from ledgerline.operators.ordered import running_aggregate, sessions
from ledgerline.operators.windows import late_flags, windowed, with_stream_time
from ledgerline.plans.common import invoice_log, invoice_records, pruned_value, with_bill_time, write_bill_date_quarantine
from ledgerline.session import new_location
from ledgerline.sources.topics import RECORD_ID

GLOBAL_KEY = "1"


AMOUNT_FIELDS = ["orderLine.numUnits", "orderLine.unitPrice"]


def _live(spark: SparkSession, data_dir: str, *cols: str, fields: list[str]) -> DataFrame:
    return invoice_records(spark, data_dir, "value", *cols, fields=fields).filter(F.col("value").isNotNull())


def upper_key_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line amounts grouped by upper-cased invoice key: record count and amount sum per key."""
    recs = _live(spark, data_dir, "key", fields=AMOUNT_FIELDS).withColumn("amount", line_amount())
    used = recs.filter(F.col("key").isNotNull() & F.col("amount").isNotNull())
    return used.groupBy(F.upper("key").alias("key")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount_sum")
    )


def line_amount_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per distinct line amount (NaNs form one group, as do 0.0 and -0.0)."""
    recs = _live(spark, data_dir, fields=AMOUNT_FIELDS).withColumn("amount", line_amount()).filter(F.col("amount").isNotNull())
    return recs.groupBy("amount").agg(F.count(F.lit(1)).alias("records"))


def _global(df: DataFrame, *aggs) -> DataFrame:
    return df.groupBy(F.lit(GLOBAL_KEY).alias("key")).agg(*aggs)


def global_revenue_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every record's total under key '1' (no row when nothing counts)."""
    return _global(_live(spark, data_dir, fields=["total"]), F.sum(zero_if_null(F.col("value.total"))).alias("revenue"))


def global_revenue_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same global revenue written as a fold from an explicit zero."""
    return _global(
        _live(spark, data_dir, fields=["total"]), (F.lit(0.0) + F.sum(zero_if_null(F.col("value.total")))).alias("revenue")
    )


def _per_unit(units, revenue):
    return F.when(units != 0, revenue / units)


def _units_and_revenue() -> list[Column]:
    return [
        F.sum(zero_if_null(F.col("value.quantite")).cast("long")).alias("units"),
        F.sum(zero_if_null(F.col("value.total"))).alias("revenue"),
    ]


def unit_totals(records: DataFrame) -> DataFrame:
    """Units, revenue and revenue per unit of all ``records`` (a table or a stream) under key '1'."""
    return _global(records, *_units_and_revenue()).withColumn("per_unit", _per_unit(F.col("units"), F.col("revenue")))


def revenue_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global units, revenue and revenue per unit (null when units sum to 0)."""
    return unit_totals(_live(spark, data_dir, fields=["quantite", "total"]))


def _billed(spark: SparkSession, data_dir: str, job: str, *cols: str, fields: list[str]) -> DataFrame:
    """Non-tombstone records with a valid billing time; invalid ones are written to a quarantine first."""
    recs = invoice_records(spark, data_dir, "key", "value", *cols, fields=["orderLine.billDate", *fields])
    write_bill_date_quarantine(spark, recs, job)
    return with_bill_time(recs.filter(F.col("value").isNotNull())).filter(F.col("event_time").isNotNull())


def revenue_windows(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Revenue and records of a table or a stream per time window, under key '1'."""
    return windowed(
        df,
        ts,
        size,
        [F.sum(zero_if_null(F.col("value.total"))).alias("revenue"), F.count(F.lit(1)).alias("records")],
        slide=slide,
        key=F.lit(GLOBAL_KEY),
    )


def tumbling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global revenue per 15-second tumbling window of billing time."""
    return revenue_windows(_billed(spark, data_dir, "tumbling_revenue", fields=["total"]), "event_time", "15 seconds")


def hopping_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global revenue per 15-second window advancing every 3 seconds, on billing time."""
    return revenue_windows(_billed(spark, data_dir, "hopping_revenue", fields=["total"]), "event_time", "15 seconds", "3 seconds")


def unit_windows(records: DataFrame, size: str = "10 seconds") -> DataFrame:
    """Records, units, revenue and revenue per unit of a table or a stream per window of billing time."""
    out = windowed(records, "event_time", size, [F.count(F.lit(1)).alias("records"), *_units_and_revenue()], key=F.lit(GLOBAL_KEY))
    return out.withColumn("per_unit", _per_unit(F.col("units"), F.col("revenue")))


def tumbling_unit_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and revenue per unit per 10-second tumbling window of billing time."""
    return unit_windows(_billed(spark, data_dir, "tumbling_unit_average", fields=["quantite", "total"])).drop("records")


def record_time_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global revenue per 15-second tumbling window of the record timestamp."""
    return revenue_windows(_live(spark, data_dir, "timestamp", fields=["total"]), "timestamp", "15 seconds")


SESSION_GAP_SECONDS = 15


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per invoice key per activity session (15-second gap) on billing time."""
    recs = _billed(spark, data_dir, "session_count", fields=[]).filter(F.col("key").isNotNull())
    return sessions(recs, "event_time", SESSION_GAP_SECONDS).select("key", "session_start", "session_end", "records")


def record_time_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per key per activity session (15-second gap) on the record timestamp."""
    recs = _live(spark, data_dir, "key", "timestamp", fields=[]).filter(F.col("key").isNotNull())
    return sessions(recs, "timestamp", SESSION_GAP_SECONDS).select("key", "session_start", "session_end", "records")


LATE_WINDOW_SECONDS = 15
LATE_GRACE_SECONDS = 3


def late_data_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global revenue per 15-second billing-time window, dropping records that arrive after the
    window's end plus a 3-second grace, judged by each topic partition's stream time."""
    used = _billed(spark, data_dir, "late_data_grace", fields=["total"]).select("topic", "partition", "offset", "event_time", "value")
    flagged = late_flags(with_stream_time(used, "event_time"), "event_time", LATE_WINDOW_SECONDS, LATE_GRACE_SECONDS)
    accepted = ~F.col("late")
    return flagged.groupBy(F.lit(GLOBAL_KEY).alias("key"), "window_start", "window_end").agg(
        F.sum(F.when(accepted, zero_if_null(F.col("value.total"))).otherwise(F.lit(0.0))).alias("revenue"),
        F.count_if(accepted).alias("records"),
        F.count_if(F.col("late")).alias("dropped"),
    )


def daily_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, revenue and record count per billing day and product."""
    recs = _billed(spark, data_dir, "daily_revenue_by_product", fields=["quantite", "total", "orderLine.productId"]).filter(F.col("value.orderLine.productId").isNotNull())
    return recs.groupBy("bill_day", F.col("value.orderLine.productId").alias("productId")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(zero_if_null(F.col("value.quantite")).cast("long")).alias("units"),
        F.sum(zero_if_null(F.col("value.total"))).alias("revenue"),
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per billing day, invoices and revenue as first reported beside those that stand after all corrections and deletes.

    An invoice's first and last version each count on their own billing day.
    """
    records = invoice_log(spark, data_dir).filter(F.col("key").isNotNull())
    records = records.select("key", *RECORD_ID, pruned_value(["total", "orderLine.billDate"]).alias("value"))
    version, order = F.struct(*RECORD_ID, "value"), F.struct("offset", "partition")
    path = new_location(spark, "revenue_restatement/versions")
    records.groupBy("key").agg(
        F.min_by(version, F.when(F.col("value").isNotNull(), order)).alias("first"), F.max_by(version, order).alias("current")
    ).write.parquet(path)
    ends = spark.read.parquet(path)
    states = ends.select("key", F.lit(True).alias("first"), F.col("first").alias("version")).unionByName(
        ends.select("key", F.lit(False).alias("first"), F.col("current").alias("version"))
    ).select("key", "first", "version.*")
    write_bill_date_quarantine(spark, states.drop("first").distinct(), "revenue_restatement")
    billed = with_bill_time(states.filter(F.col("value").isNotNull())).filter(F.col("bill_day").isNotNull())
    total = zero_if_null(F.col("value.total"))
    return billed.groupBy("bill_day").agg(
        F.count_if("first").alias("first_invoices"),
        F.sum(F.when(F.col("first"), total).otherwise(0.0)).alias("first_revenue"),
        F.count_if(~F.col("first")).alias("current_invoices"),
        F.sum(F.when(~F.col("first"), total).otherwise(0.0)).alias("current_revenue"),
    )


def tier_revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and line amounts per billing day and amount tier."""
    recs = _billed(spark, data_dir, "tier_revenue_by_day", fields=AMOUNT_FIELDS).withColumn("amount", line_amount())
    recs = recs.filter(is_real_number(F.col("amount")))
    return recs.groupBy("bill_day", amount_tier(F.col("amount")).alias("branch")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("amount").alias("amount_sum")
    )


# A global scan's bucket holds this many offsets of every topic partition, so it is kept narrower
# than the per-key buckets.
GLOBAL_BUCKET_WIDTH = 4096


def running_global_revenue(spark: SparkSession, data_dir: str, bucket_width: int = GLOBAL_BUCKET_WIDTH) -> DataFrame:
    """The running global revenue after each record, in (offset, partition) order."""
    recs = _live(spark, data_dir, fields=["total"]).select("partition", "offset", zero_if_null(F.col("value.total")).alias("_t"))
    return running_aggregate(recs, "_t", out="running_revenue", bucket_width=bucket_width).select(
        "partition", "offset", "running_revenue"
    )


def udaf_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, fold invoices in record order: units, revenue and the last invoice ID seen.

    The fold is associative (sums and a last-value), so it runs as combinable
    built-in aggregates instead of a per-group Python fold.
    """
    recs = _live(spark, data_dir, fields=["quantite", "total", "factureId", "orderLine.productId"]).filter(
        F.col("value.orderLine.productId").isNotNull()
    )
    order = F.struct("offset", "partition")
    return recs.groupBy(F.col("value.orderLine.productId").alias("productId")).agg(
        F.sum(zero_if_null(F.col("value.quantite")).cast("long")).alias("units"),
        F.sum(zero_if_null(F.col("value.total"))).alias("revenue"),
        F.max_by(F.col("value.factureId"), order).alias("last_factureId"),
    )


_R = 'WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE value IS NOT NULL)'
_B = (
    _R
    + """, b AS (SELECT r.*, CASE WHEN regexp_full_match(value.orderLine.billDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(value.orderLine.billDate, '%d/%m/%Y') AS TIMESTAMPTZ) END AS et FROM r),
v AS (SELECT * FROM b WHERE et IS NOT NULL)"""
)

UPPER_KEY_GROUPS_SQL = (
    _R
    + """, a AS (SELECT key, CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS amount FROM r)
SELECT upper(key) AS key, count(*) AS records, sum(amount) AS amount_sum FROM a
WHERE key IS NOT NULL AND amount IS NOT NULL GROUP BY 1"""
)

AMOUNT_GROUPS_SQL = (
    _R
    + """, a AS (SELECT CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS amount FROM r)
SELECT amount + 0.0 AS amount, count(*) AS records FROM a WHERE amount IS NOT NULL GROUP BY 1"""
)

GLOBAL_REVENUE_SQL = _R + """ SELECT '1' AS key, sum(coalesce(value.total, 0)) AS revenue FROM r HAVING count(*) > 0"""

REVENUE_PER_UNIT_SQL = (
    _R
    + """ SELECT '1' AS key, sum(coalesce(value.quantite, 0))::BIGINT AS units, sum(coalesce(value.total, 0)) AS revenue,
       sum(coalesce(value.total, 0)) / nullif(sum(coalesce(value.quantite, 0)), 0) AS per_unit FROM r HAVING count(*) > 0"""
)

TUMBLING_REVENUE_SQL = (
    _B
    + """ SELECT '1' AS key, to_timestamp(floor(epoch(et) / 15) * 15) AS window_start,
       to_timestamp(floor(epoch(et) / 15) * 15 + 15) AS window_end,
       sum(coalesce(value.total, 0)) AS revenue, count(*) AS records FROM v GROUP BY 2, 3"""
)

HOPPING_REVENUE_SQL = (
    _B
    + """, h AS (SELECT v.*, floor(epoch(et) / 3) * 3 - 3 * i AS ws FROM v, range(5) t(i))
SELECT '1' AS key, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       sum(coalesce(value.total, 0)) AS revenue, count(*) AS records FROM h GROUP BY ws"""
)

UNIT_AVERAGE_SQL = (
    _B
    + """ SELECT '1' AS key, to_timestamp(floor(epoch(et) / 10) * 10) AS window_start,
       to_timestamp(floor(epoch(et) / 10) * 10 + 10) AS window_end,
       sum(coalesce(value.quantite, 0))::BIGINT AS units, sum(coalesce(value.total, 0)) AS revenue,
       sum(coalesce(value.total, 0)) / nullif(sum(coalesce(value.quantite, 0)), 0) AS per_unit FROM v GROUP BY 2, 3"""
)

RECORD_TIME_TUMBLING_SQL = (
    _R
    + """ SELECT '1' AS key, to_timestamp(floor(epoch_us(timestamp) / 15000000) * 15) AS window_start,
       to_timestamp(floor(epoch_us(timestamp) / 15000000) * 15 + 15) AS window_end,
       sum(coalesce(value.total, 0)) AS revenue, count(*) AS records FROM r GROUP BY 2, 3"""
)


def _sessions_sql(source: str, ts: str) -> str:
    return (
        source
        + f""", s AS (SELECT key, {ts} AS t, count(*) AS c FROM {'v' if ts == 'et' else 'r'} WHERE key IS NOT NULL GROUP BY 1, 2),
g AS (SELECT key, t, c, CASE WHEN lag(t) OVER (PARTITION BY key ORDER BY t) IS NULL
        OR epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY key ORDER BY t)) > 15000000 THEN 1 ELSE 0 END AS f FROM s),
n AS (SELECT key, t, c, sum(f) OVER (PARTITION BY key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT key, min(t) AS session_start, max(t) AS session_end, sum(c)::BIGINT AS records FROM n GROUP BY key, sid"""
    )


SESSION_COUNT_SQL = _sessions_sql(_B, "et")
RECORD_TIME_SESSIONS_SQL = _sessions_sql(_R, "timestamp")

LATE_GRACE_SQL = (
    _B
    + """, w AS (SELECT v.*, floor(epoch(et) / 15) * 15 AS ws,
        max(et) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS st FROM v),
l AS (SELECT *, epoch(st) >= ws + 15 + 3 AS late FROM w)
SELECT '1' AS key, to_timestamp(ws) AS window_start, to_timestamp(ws + 15) AS window_end,
       sum(CASE WHEN late THEN 0 ELSE coalesce(value.total, 0) END) AS revenue,
       count(*) FILTER (WHERE NOT late) AS records, count(*) FILTER (WHERE late) AS dropped
FROM l GROUP BY ws"""
)

DAILY_PRODUCT_SQL = (
    _B
    + """ SELECT CAST(et AS DATE) AS bill_day, value.orderLine.productId AS productId, count(*) AS records,
       sum(coalesce(value.quantite, 0))::BIGINT AS units, sum(coalesce(value.total, 0)) AS revenue
FROM v WHERE value.orderLine.productId IS NOT NULL GROUP BY 1, 2"""
)

RESTATEMENT_SQL = """
WITH l AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE key IS NOT NULL),
f AS (SELECT DISTINCT ON (key) key, value FROM l WHERE value IS NOT NULL ORDER BY key, "offset"),
c AS (SELECT DISTINCT ON (key) key, value FROM l ORDER BY key, "offset" DESC),
s AS (SELECT true AS is_first, value FROM f UNION ALL SELECT false, value FROM c WHERE value IS NOT NULL),
d AS (SELECT is_first, coalesce(value.total, 0) AS total,
             CASE WHEN regexp_full_match(value.orderLine.billDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                  THEN CAST(try_strptime(value.orderLine.billDate, '%d/%m/%Y') AS DATE) END AS bill_day FROM s)
SELECT bill_day, count(*) FILTER (WHERE is_first) AS first_invoices,
       sum(CASE WHEN is_first THEN total ELSE 0 END) AS first_revenue,
       count(*) FILTER (WHERE NOT is_first) AS current_invoices,
       sum(CASE WHEN is_first THEN 0 ELSE total END) AS current_revenue
FROM d WHERE bill_day IS NOT NULL GROUP BY 1
"""

TIER_DAY_SQL = (
    _B
    + """, a AS (SELECT et, CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS amount FROM v)
SELECT CAST(et AS DATE) AS bill_day,
       CAST(CASE WHEN amount > 10000 THEN 0 WHEN amount > 5000 THEN 1 WHEN amount > 2000 THEN 2 ELSE 3 END AS INT) AS branch,
       count(*) AS records, sum(amount) AS amount_sum
FROM a WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY 1, 2"""
)

RUNNING_REVENUE_SQL = (
    _R
    + """ SELECT "partition", "offset", sum(coalesce(value.total, 0)) OVER (ORDER BY "offset", "partition"
       ROWS UNBOUNDED PRECEDING) AS running_revenue FROM r"""
)

PRODUCT_FOLD_SQL = (
    _R
    + """ SELECT value.orderLine.productId AS productId, sum(coalesce(value.quantite, 0))::BIGINT AS units,
       sum(coalesce(value.total, 0)) AS revenue, arg_max_null(value.factureId, ("offset", "partition")) AS last_factureId
FROM r WHERE value.orderLine.productId IS NOT NULL GROUP BY 1"""
)
