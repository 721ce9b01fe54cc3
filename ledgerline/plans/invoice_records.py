"""Per-record invoice jobs: amounts, re-keying, filters, tier routing, tokens and fan-outs.

Each job reads ``invoice_log``, keeps one row per record and applies narrow
column expressions, so the only shuffle is the record deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.invoice import TIER_LOWER_BOUNDS, is_real_number, line_amount
from ledgerline.functions.text import char_at, drop_leading, split_dropping_trailing
from ledgerline.operators.routing import fan_out, keep, keep_not, route
from ledgerline.plans.common import invoice_records
from ledgerline.session import new_location

LARGE_LINE_THRESHOLD = 2000.0
AMOUNT_FIELDS = ["orderLine.numUnits", "orderLine.unitPrice"]


def _amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_records(spark, data_dir, "key", "value", fields=AMOUNT_FIELDS).select(
        "partition", "offset", "key", "value", line_amount().alias("amount")
    )


def line_amount_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's line amount under its key, plus the key without its first two characters."""
    return _amounts(spark, data_dir).select(
        "partition", "offset", "key", "amount", drop_leading(F.col("key"), 2).alias("new_key")
    )


def _large(amount):
    return is_real_number(amount) & (amount > LARGE_LINE_THRESHOLD)


def large_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose line amount is above 2000 (NaN, null and tombstones excluded)."""
    return keep(_amounts(spark, data_dir), _large(F.col("amount"))).select("partition", "offset", "key", "amount")


def small_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact complement of ``large_line_filter``."""
    return keep_not(_amounts(spark, data_dir), _large(F.col("amount"))).select("partition", "offset", "key", "amount")


def product_name_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product name of each invoice split on U+0020 into one array per record."""
    return (
        invoice_records(spark, data_dir, "key", "value", fields=["productName"])
        .filter(F.col("value").isNotNull())
        .select("partition", "offset", "key", split_dropping_trailing(F.col("value.productName"), " ").alias("tokens"))
    )


def invoice_fanout_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three numbers per invoice under its key: line amount, units, unit price."""
    live = _amounts(spark, data_dir).filter(F.col("value").isNotNull())
    return fan_out(
        live,
        [
            {"value": F.col("amount")},
            {"value": F.col("value.orderLine.numUnits").cast("double")},
            {"value": F.col("value.orderLine.unitPrice")},
        ],
        keep_cols=["partition", "offset", "key"],
    ).select("partition", "offset", "seq", "key", "value")


def invoice_fanout_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three re-keyed records per invoice: (upper key, amount), (second key character, units),
    (key minus its first character, unit price)."""
    live = _amounts(spark, data_dir).filter(F.col("value").isNotNull())
    k = F.col("key")
    return fan_out(
        live,
        [
            {"new_key": F.upper(k), "value": F.col("amount")},
            {"new_key": char_at(k, 1), "value": F.col("value.orderLine.numUnits").cast("double")},
            {"new_key": drop_leading(k, 1), "value": F.col("value.orderLine.unitPrice")},
        ],
        keep_cols=["partition", "offset"],
    ).select("partition", "offset", "seq", "new_key", "value")


def route_by_tier(df: DataFrame) -> DataFrame:
    """Route rows by ``amount`` to the first matching tier: above 10000, above 5000, above 2000, at most 2000.

    Null and NaN amounts match no tier and are dropped.
    """
    a = F.col("amount")
    real = is_real_number(a)
    bounds = TIER_LOWER_BOUNDS
    return route(df, [real & (a > bounds[0]), real & (a > bounds[1]), real & (a > bounds[2]), real & (a <= bounds[2])])


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    live = _amounts(spark, data_dir).filter(F.col("value").isNotNull())
    return route_by_tier(live).select("partition", "offset", "key", "amount", "branch")


def amount_tier_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invoice records into four amount tiers; each tier is written to its own output folder."""
    path = new_location(spark, "amount_tier_branch")
    _routed(spark, data_dir).write.partitionBy("branch").parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "key", "amount", F.col("branch").cast("int"))


def amount_tier_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of tiers 3, 0 and 1 (amounts up to 2000 or above 5000)."""
    return _routed(spark, data_dir).filter(F.col("branch").isin(3, 0, 1))


# DuckDB SQL stating the expected results over the landed tables, used by the tests.
LINE_AMOUNTS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log)
SELECT "partition", "offset", key,
       CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS amount,
       CASE WHEN key IS NULL THEN NULL ELSE substr(key, 3) END AS new_key
FROM r
"""

LARGE_LINES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log),
a AS (SELECT "partition", "offset", key, CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS amount FROM r)
SELECT * FROM a WHERE amount > 2000 AND NOT isnan(amount)
"""

SMALL_LINES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log),
a AS (SELECT "partition", "offset", key, CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS amount FROM r)
SELECT * FROM a WHERE NOT coalesce(amount > 2000 AND NOT isnan(amount), false)
"""

TIER_ROUTING_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE value IS NOT NULL),
a AS (SELECT "partition", "offset", key, CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS amount FROM r)
SELECT *, CAST(CASE WHEN amount > 10000 THEN 0 WHEN amount > 5000 THEN 1 WHEN amount > 2000 THEN 2 ELSE 3 END AS INT) AS branch
FROM a WHERE amount IS NOT NULL AND NOT isnan(amount)
"""

TIER_MERGE_SQL = TIER_ROUTING_SQL.replace(
    "FROM a WHERE amount IS NOT NULL AND NOT isnan(amount)",
    "FROM a WHERE amount IS NOT NULL AND NOT isnan(amount) AND NOT (amount > 2000 AND amount <= 5000)",
)

FANOUT_VALUES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM invoice_log WHERE value IS NOT NULL)
SELECT "partition", "offset", 0 AS seq, key, CAST(value.orderLine.numUnits AS DOUBLE) * value.orderLine.unitPrice AS value FROM r
UNION ALL SELECT "partition", "offset", 1, key, CAST(value.orderLine.numUnits AS DOUBLE) FROM r
UNION ALL SELECT "partition", "offset", 2, key, value.orderLine.unitPrice FROM r
"""
