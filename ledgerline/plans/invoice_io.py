"""Invoice jobs that stamp times, enrich, observe, export or publish records."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.binary import encode_float64, encode_int32
from ledgerline.functions.dates import bill_date_problem
from ledgerline.functions.invoice import NO_MATCH_DESCRIPTION, line_amount
from ledgerline.operators import udf
from ledgerline.operators.json_codec import (
    REQUIRED_LINE,
    changed_leaves,
    classify_and_parse,
    to_json_payload,
    typed_null_violations,
)
from ledgerline.operators.lookup import enrich
from ledgerline.operators.routing import for_each, peek
from ledgerline.plans.common import invoice_records, with_bill_time, write_bill_date_quarantine
from ledgerline.session import new_location
from ledgerline.sources.topics import read_table

AMOUNT_FIELDS = ["orderLine.numUnits", "orderLine.unitPrice"]


def event_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-tombstone record with its billing time; invalid billing dates are flagged and quarantined."""
    recs = invoice_records(spark, data_dir, "key", "value", fields=["orderLine.billDate"])
    write_bill_date_quarantine(spark, recs, "event_time_stamp")
    return with_bill_time(recs.filter(F.col("value").isNotNull())).select(
        "partition", "offset", "key", "bill_text", "event_time", F.col("event_time").isNotNull().alias("valid")
    )


def invalid_bill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-tombstone records whose billing date cannot be used, with why: 'missing' (no order line or
    no billDate), 'bad_format' (not d/M/yyyy with a four-digit year) or 'not_a_date' (31/02, 00/01, ...)."""
    recs = invoice_records(spark, data_dir, "key", "value", fields=["orderLine.billDate"]).filter(F.col("value").isNotNull())
    stamped = with_bill_time(recs).filter(F.col("bill_day").isNull())
    return stamped.select("partition", "offset", "key", "bill_text", bill_date_problem(F.col("bill_text")).alias("reason"))


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record stamped with the wall-clock time of processing (one instant per query run)."""
    return invoice_records(spark, data_dir, "key", "timestamp").select(
        "partition", "offset", "key", "timestamp", F.current_timestamp().alias("processed_at")
    )


def product_description_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's product ID replaced by its catalog description, or the fallback text."""
    recs = invoice_records(spark, data_dir, "key", "value", fields=["orderLine.productId"])
    return described(recs, read_table(spark, data_dir, "product_catalog"))


def described(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """The product ID and its catalog description, or the fallback text, for each invoice of a table or a stream."""
    products = records.filter(F.col("value").isNotNull()).select(
        "partition", "offset", "key", F.col("value.orderLine.productId").alias("productId")
    )
    return enrich(products, catalog.select("productId", "description"), "productId").select(
        "partition", "offset", "key", "productId", F.coalesce("description", F.lit(NO_MATCH_DESCRIPTION)).alias("description")
    )


def peek_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass invoice records on to a landing table unchanged while observing counts and the amount sum."""
    recs = invoice_records(spark, data_dir, "key", "value", "timestamp")
    amount = line_amount()
    observed, obs = peek(
        recs,
        "invoice_peek",
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.sum(amount).alias("amount_sum"),
    )
    observed.write.parquet(new_location(spark, "peek_metrics"))
    m = obs.get
    schema = "records bigint, tombstones bigint, null_keys bigint, amount_sum double"
    return spark.createDataFrame(
        [(m["records"], m["tombstones"], m["null_keys"], None if m["amount_sum"] is None else float(m["amount_sum"]))],
        schema,
    )


def foreach_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a side effect once per invoice record: accumulate record and amount totals in the tasks."""
    recs = invoice_records(spark, data_dir, "value", fields=AMOUNT_FIELDS).select(line_amount().alias("amount"))
    count = spark.sparkContext.accumulator(0)
    total = spark.sparkContext.accumulator(0.0)

    def effect(row):
        count.add(1)
        if row["amount"] is not None:
            total.add(row["amount"])

    for_each(recs, effect)
    return spark.createDataFrame([(count.value, float(total.value))], "records bigint, amount_sum double")


def _amount_mapper(units: pa.Array, price: pa.Array) -> pa.Array:
    return pc.multiply(pc.cast(units, pa.float64()), price)


def _upper_key_selector(key: pa.Array) -> pa.Array:
    # Python's str.upper applies the full Unicode mapping, like Spark's upper.
    return pa.array([None if k is None else k.upper() for k in key.to_pylist()], pa.string())


def _large_predicate(amount: pa.Array) -> pa.Array:
    return pc.fill_null(pc.greater(amount, 2000.0), False)


def udf_scalar(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-supplied vectorised mapper, key selector and predicate applied to each record."""
    recs = invoice_records(spark, data_dir, "key", "value", fields=AMOUNT_FIELDS).filter(F.col("value").isNotNull())
    mapper = udf.scalar(_amount_mapper, T.DoubleType())
    selector = udf.scalar(_upper_key_selector, T.StringType())
    predicate = udf.scalar(_large_predicate, T.BooleanType())
    mapped = recs.select(
        "partition",
        "offset",
        "key",
        mapper(F.col("value.orderLine.numUnits"), F.col("value.orderLine.unitPrice")).alias("amount"),
        selector(F.col("key")).alias("new_key"),
    )
    return mapped.withColumn("keep", predicate(F.col("amount")))


def _keyed_fanout(batch: pa.RecordBatch) -> pa.Table:
    """Three re-keyed rows per invoice row: (upper key, amount), (second key character, units),
    (key minus its first character, unit price)."""
    keys = batch.column("key").to_pylist()
    units = pc.cast(batch.column("numUnits"), pa.float64())
    price = batch.column("unitPrice")
    new_keys = [
        [None if k is None else k.upper() for k in keys],
        [None if k is None else k[1:2] for k in keys],
        [None if k is None else k[1:] for k in keys],
    ]
    values = [pc.multiply(units, price), units, price]
    n = batch.num_rows
    parts = [
        pa.table(
            {
                "partition": batch.column("partition"),
                "offset": batch.column("offset"),
                "seq": pa.array([seq] * n, pa.int32()),
                "new_key": pa.array(new_keys[seq], pa.string()),
                "value": values[seq],
            }
        )
        for seq in range(3)
    ]
    return pa.concat_tables(parts)


def udtf_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user-supplied one-to-many function: three re-keyed records per invoice."""
    recs = (
        invoice_records(spark, data_dir, "key", "value", fields=AMOUNT_FIELDS)
        .filter(F.col("value").isNotNull())
        .select("partition", "offset", "key", "value.orderLine.numUnits", "value.orderLine.unitPrice")
    )
    return udf.flat_map(recs, _keyed_fanout, "partition int, offset bigint, seq int, new_key string, value double")


def quantity_topic_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's quantity as a 4-byte big-endian integer topic keyed like the input."""
    path = new_location(spark, "quantity_topic_export")
    recs = invoice_records(spark, data_dir, "key", "value", fields=["quantite"])
    recs.select(
        F.encode("key", "UTF-8").alias("key"),
        encode_int32(F.col("value.quantite")).alias("value"),
        F.lit("quantities").alias("topic"),
        "partition",
        "offset",
    ).write.parquet(path)
    return spark.read.parquet(path).select("partition", "offset", F.decode("key", "UTF-8").alias("key"), "value")


def upper_key_amount_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line amounts under upper-cased keys, written as a double-valued topic and read back from it."""
    path = new_location(spark, "upper_key_amount_write")
    recs = invoice_records(spark, data_dir, "key", "value", fields=AMOUNT_FIELDS).filter(
        F.col("value").isNotNull() & F.col("key").isNotNull()
    )
    recs.select(
        F.encode(F.upper("key"), "UTF-8").alias("key"),
        encode_float64(line_amount()).alias("value"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
    ).write.parquet(path)
    return spark.read.parquet(path).select("src_partition", "src_offset", F.decode("key", "UTF-8").alias("key"), "value")


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice records written as UTF-8 JSON payloads (null fields left out, tombstones null)."""
    path = new_location(spark, "json_export")
    recs = invoice_records(spark, data_dir, "key", "value", "timestamp")
    recs.select(
        F.encode("key", "UTF-8").alias("key"),
        F.encode(to_json_payload(F.col("value")), "UTF-8").alias("value"),
        "topic",
        "partition",
        "offset",
        "timestamp",
    ).write.parquet(path)
    return spark.read.parquet(path).select(
        "partition", "offset", F.decode("key", "UTF-8").alias("key"), F.decode("value", "UTF-8").alias("value")
    )


def roundtrip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice records that change when exported to JSON and parsed back strictly."""
    recs = invoice_records(spark, data_dir, "key", "value").filter(F.col("value").isNotNull())
    payload = recs.withColumn("_payload", F.encode(to_json_payload(F.col("value")), "UTF-8"))
    parsed = classify_and_parse(payload, "_payload")
    names = [f.name for f in parsed.schema.fields]
    back = {n: F.col(n) for n in names}
    rejected = F.col("reason").isNotNull()
    changed = F.when(rejected, F.array().cast("array<string>")).otherwise(changed_leaves(F.col("value"), back))
    row = F.struct(
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
        F.col("key").alias("key"),
        rejected.alias("rejected"),
        changed.alias("changed"),
    )
    # Selecting rows through an outer generator and filtering its output keeps Catalyst from
    # pushing the predicate (and with it the whole JSON round trip) below the parse.
    flagged = parsed.select(F.when(row["rejected"] | (F.size(row["changed"]) > 0), F.array(row)).alias("_out"))
    return flagged.select(F.inline_outer("_out")).filter(F.col("rejected").isNotNull())


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required invoice field, non-tombstone records holding null there, before any defaults."""
    fields = ["quantite", "total", "orderLine", *[f"orderLine.{n}" for n in REQUIRED_LINE]]
    recs = invoice_records(spark, data_dir, "value", fields=fields).filter(F.col("value").isNotNull())
    return typed_null_violations(recs)


PRODUCT_LOOKUP_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE value IS NOT NULL)
SELECT r."partition", r."offset", r.key, r.value.orderLine.productId AS productId,
       coalesce(c.description, 'Pas de valeurs correspondantes') AS description
FROM r LEFT JOIN product_catalog c ON c.productId = r.value.orderLine.productId
"""

EVENT_TIME_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE value IS NOT NULL),
b AS (SELECT "partition", "offset", key, value.orderLine.billDate AS bill_text FROM r),
p AS (SELECT *, CASE WHEN regexp_full_match(bill_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(bill_text, '%d/%m/%Y') END AS t FROM b)
SELECT "partition", "offset", key, bill_text, CAST(t AS TIMESTAMPTZ) AS event_time, t IS NOT NULL AS valid FROM p
"""

INVALID_BILL_DATES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE value IS NOT NULL),
b AS (SELECT "partition", "offset", key, value.orderLine.billDate AS bill_text FROM r)
SELECT "partition", "offset", key, bill_text,
       CASE WHEN bill_text IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(bill_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN 'bad_format'
            ELSE 'not_a_date' END AS reason
FROM b WHERE bill_text IS NULL OR NOT regexp_full_match(bill_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
   OR try_strptime(bill_text, '%d/%m/%Y') IS NULL
"""

CONTRACT_CHECK_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE value IS NOT NULL)
SELECT 'quantite' AS field, count(*) FILTER (WHERE value.quantite IS NULL) AS violations, count(*) AS checked FROM r
UNION ALL SELECT 'total', count(*) FILTER (WHERE value.total IS NULL), count(*) FROM r
UNION ALL SELECT 'orderLine', count(*) FILTER (WHERE value.orderLine IS NULL), count(*) FROM r
UNION ALL SELECT 'orderLine.billDate', count(*) FILTER (WHERE value.orderLine.billDate IS NULL), count(*) FROM r WHERE value.orderLine IS NOT NULL
UNION ALL SELECT 'orderLine.unitPrice', count(*) FILTER (WHERE value.orderLine.unitPrice IS NULL), count(*) FROM r WHERE value.orderLine IS NOT NULL
UNION ALL SELECT 'orderLine.totalPrice', count(*) FILTER (WHERE value.orderLine.totalPrice IS NULL), count(*) FROM r WHERE value.orderLine IS NOT NULL
UNION ALL SELECT 'orderLine.numUnits', count(*) FILTER (WHERE value.orderLine.numUnits IS NULL), count(*) FROM r WHERE value.orderLine IS NOT NULL
"""

QUANTITY_EXPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log)
SELECT "partition", "offset", key,
       CASE WHEN value.quantite IS NULL THEN NULL
            ELSE unhex(lpad(to_hex(CAST(value.quantite AS BIGINT) & 4294967295), 8, '0')) END AS value
FROM r
"""

PEEK_METRICS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log)
SELECT count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       sum(CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice) AS amount_sum
FROM r
"""
