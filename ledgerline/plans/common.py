"""Shared steps of the invoice jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import bill_date_problem, midnight_utc, parse_day_month_year
from ledgerline.session import new_location
from ledgerline.sources.topics import distinct_records, read_table


def invoice_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_log")


def pruned_value(fields: list[str]) -> Column:
    """The invoice ``value`` struct cut down to ``fields`` (``name`` or ``orderLine.name``).

    Null-ness of ``value`` and of ``orderLine`` is kept, so code written against
    the full struct reads the pruned one unchanged.  Only the listed leaves are
    read from Parquet and shuffled.
    """
    value = F.col("value")
    top = [f for f in fields if "." not in f and f != "orderLine"]
    line = [f.split(".", 1)[1] for f in fields if f.startswith("orderLine.")]
    parts = [value[f].alias(f) for f in top]
    if line or "orderLine" in fields:
        ol = value["orderLine"]
        inner = [ol[f].alias(f) for f in line] or [F.lit(True).alias("present")]
        parts.append(F.when(ol.isNotNull(), F.struct(*inner)).alias("orderLine"))
    if not parts:
        parts = [F.lit(True).alias("present")]
    return F.when(value.isNotNull(), F.struct(*parts))


def invoice_records(spark: SparkSession, data_dir: str, *cols: str, fields: list[str] | None = None) -> DataFrame:
    """Distinct invoice records projected to ``cols`` plus the record identity.

    With ``fields``, a selected ``value`` keeps only those invoice fields, so the
    scan reads and the deduplication shuffles only what the job uses.
    """
    df = invoice_log(spark, data_dir)
    keep = list(dict.fromkeys(["topic", "partition", "offset", *cols]))
    exprs = [pruned_value(fields).alias("value") if (c == "value" and fields is not None) else F.col(c) for c in keep]
    return distinct_records(df.select(*exprs))


def with_bill_time(df: DataFrame) -> DataFrame:
    """Add ``bill_text``, ``bill_day`` (DATE) and ``event_time`` (00:00 UTC) from ``value.orderLine.billDate``."""
    text = F.col("value.orderLine.billDate")
    return (
        df.withColumn("bill_text", text)
        .withColumn("bill_day", parse_day_month_year(F.col("bill_text")))
        .withColumn("event_time", midnight_utc(F.col("bill_day")))
    )


def write_bill_date_quarantine(spark: SparkSession, records: DataFrame, job: str) -> str:
    """Write non-tombstone records whose billDate is not a valid day/month/year date to their own table.

    ``records`` must carry the record identity, ``key`` and ``value``.  Only the
    columns needed to find and identify bad records are read.
    """
    path = new_location(spark, f"{job}/quarantine")
    invalid_bill_records(records).write.parquet(path)
    return path


def invalid_bill_records(records: DataFrame) -> DataFrame:
    """The non-tombstone records of a table or a stream without a valid billDate, each with the reason."""
    return (
        with_bill_time(records.filter(F.col("value").isNotNull()))
        .filter(F.col("bill_day").isNull())
        .select("topic", "partition", "offset", "key", "bill_text", bill_date_problem(F.col("bill_text")).alias("reason"))
    )
