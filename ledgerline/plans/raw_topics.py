"""Jobs over raw byte topics: JSON invoice ingest with quarantine, ingest volume, bounded replay,
and numeric result topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.binary import decode_float64, decode_int32, decode_int64
from ledgerline.operators.json_codec import classify_and_parse, field_presence_violations
from ledgerline.operators.tables import last_per_key
from ledgerline.schemas import SPREAD_INVOICE_COLUMNS
from ledgerline.session import new_location
from ledgerline.sources.topics import distinct_records, read_table, replay

TYPED_COLUMNS = ["partition", "offset", "timestamp", "key", "tombstone", *SPREAD_INVOICE_COLUMNS]
QUARANTINE_COLUMNS = ["partition", "offset", "key", "reason", "raw"]

# Schemas of the two landed folders, so an empty folder (no rejects, say) still reads as a table.
_TYPED_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, tombstone boolean, factureId string, "
    "productName string, quantite int, total double, has_order_line boolean, orderLineId string, productId string, "
    "billDate string, shipdate string, unitPrice double, totalPrice double, numUnits int, key string, reason string, raw binary"
)
_QUARANTINE_SCHEMA = _TYPED_SCHEMA


def text_key() -> Column:
    """The binary record key as text; bytes that are not UTF-8 become replacement characters."""
    return F.make_valid_utf8(F.col("key").cast("string"))


def ingest_invoice_json(raw: DataFrame, lenient: bool = False, dedup: bool = True) -> DataFrame:
    """Classify and parse raw JSON invoice records in one pass.

    Returns one row per distinct record with ``status`` ('accepted' or
    'rejected'), the typed invoice columns, and for rejected rows ``reason`` and
    the untouched ``raw`` payload.  ``dedup=False`` leaves deduplication to the
    caller (streams deduplicate with a bounded horizon).
    """
    recs = distinct_records(raw) if dedup else raw
    parsed = classify_and_parse(recs, "value", lenient=lenient)
    rejected = F.col("reason").isNotNull()
    return parsed.select(
        "topic",
        *[c for c in TYPED_COLUMNS if c != "key"],
        text_key().alias("key"),
        "reason",
        F.when(rejected, F.col("value")).alias("raw"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("status"),
    )


def land_invoice_json(spark: SparkSession, raw: DataFrame, job: str, lenient: bool = False) -> str:
    """Write typed records and the quarantine in a single pass over the input.

    The output is split by ``status`` into two folders, ``status=accepted`` (the
    typed table) and ``status=rejected`` (the quarantine), each readable as a
    table of its own.
    """
    path = new_location(spark, job)
    ingest_invoice_json(raw, lenient).write.partitionBy("status").parquet(path)
    return path


def _typed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TYPED_SCHEMA).parquet(f"{path}/status=accepted").select(*TYPED_COLUMNS)


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict JSON ingest of the raw invoice topic; rejected payloads go to a quarantine with their reason."""
    path = land_invoice_json(spark, read_table(spark, data_dir, "invoice_json"), "json_ingest")
    return _typed(spark, path)


def json_ingest_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient JSON ingest: quoted numbers accepted, fractions for int fields truncated toward zero."""
    path = land_invoice_json(spark, read_table(spark, data_dir, "invoice_json"), "json_ingest_lenient", lenient=True)
    return _typed(spark, path)


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw payloads that strict ingest rejects, each with its first reason and raw bytes."""
    path = new_location(spark, "json_quarantine")
    records = ingest_invoice_json(read_table(spark, data_dir, "invoice_json"))
    # A filter on a generator's output stays above it; below, it would repeat the whole parse.
    rows = records.select(F.inline(F.array(F.struct(*QUARANTINE_COLUMNS))))
    rows.filter(F.col("reason").isNotNull()).write.parquet(path)
    return spark.read.schema(_QUARANTINE_SCHEMA).parquet(path).select(*QUARANTINE_COLUMNS)


def contract_check_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required invoice field, raw JSON objects where it is absent or null, before any defaults."""
    return field_presence_violations(distinct_records(read_table(spark, data_dir, "invoice_json")))


def ingest_volume(raw: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, landed rows, tombstones, offset range and time range.

    Copies are counted per record first (one shuffle on the record identity),
    then rolled up per partition with map-side combining.
    """
    per_record = raw.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("value").isNull()).alias("_tomb"),
        F.min("timestamp").alias("_ts"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_copies").cast("long").alias("landed_rows"),
        F.count_if("_tomb").alias("tombstones"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("_ts").alias("first_ts"),
        F.max("_ts").alias("last_ts"),
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest volume of the raw invoice topic per partition."""
    return ingest_volume(read_table(spark, data_dir, "invoice_json"))


def invoice_replay(
    spark: SparkSession,
    data_dir: str,
    starting_offsets: dict[int, int] | None = None,
    ending_offsets: dict[int, int] | None = None,
) -> DataFrame:
    """Bounded backfill of the raw invoice topic from its earliest offset to its end.

    The replayed records are landed once; a per-partition report of records
    read is written beside them.
    """
    path = new_location(spark, "invoice_replay")
    recs = distinct_records(replay(read_table(spark, data_dir, "invoice_json"), starting_offsets, ending_offsets))
    recs.select(
        "topic", "partition", "offset", "timestamp", text_key().alias("key"), "value"
    ).write.parquet(f"{path}/records")
    landed = spark.read.parquet(f"{path}/records")
    landed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records_read"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    ).write.parquet(f"{path}/report")
    return landed


# Byte width of the value each numeric result topic carries.
NUMERIC_TOPIC_WIDTHS = {"quantities": 4, "token-counts": 8, "revenue": 8}


def decode_numeric(df: DataFrame) -> DataFrame:
    """Decode big-endian numeric values chosen by topic; ``status`` is ok, tombstone or rejected."""
    t = F.col("topic")
    v = F.col("value")
    width = F.coalesce(*(F.when(t == topic, width) for topic, width in NUMERIC_TOPIC_WIDTHS.items()))
    status = F.when(v.isNull(), "tombstone").when(F.octet_length(v) == width, "ok").otherwise("rejected")
    ok = status == "ok"
    return df.select(
        "topic",
        "partition",
        "offset",
        text_key().alias("key"),
        status.alias("status"),
        F.when(ok & (t == "quantities"), decode_int32(v)).alias("int_value"),
        F.when(ok & (t == "token-counts"), decode_int64(v)).alias("long_value"),
        F.when(ok & (t == "revenue"), decode_float64(v)).alias("double_value"),
    )


def numeric_topic_decode(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Decoded numeric result topics; records whose value has the wrong width go unchanged to ``quarantine``."""
    records = distinct_records(read_table(spark, data_dir, "numeric_topic"))
    width = F.coalesce(*(F.when(F.col("topic") == topic, width) for topic, width in NUMERIC_TOPIC_WIDTHS.items()))
    rejected = records.filter(F.col("value").isNotNull() & ~F.coalesce(F.octet_length("value") == width, F.lit(False)))
    rejected.write.parquet(quarantine or new_location(spark, "numeric_topic_decode/quarantine"))
    return decode_numeric(records)


def numeric_topic_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue result topic read back as a table: current revenue per key."""
    df = read_table(spark, data_dir, "numeric_topic").filter(F.col("topic") == "revenue")
    df = df.filter(F.col("value").isNull() | (F.octet_length("value") == 8)).withColumn("key", text_key())
    last = last_per_key(df.filter(F.col("key").isNotNull()), ["value", "offset"])
    return last.filter(F.col("value").isNotNull()).select("key", decode_float64(F.col("value")).alias("revenue"), "offset")


INGEST_COUNTS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) AS landed_rows,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones,
       min("offset") AS min_offset, max("offset") AS max_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM invoice_json GROUP BY 1, 2
"""

REPLAY_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", decode(key) AS key, value
FROM invoice_json
"""
