"""Reports on products: price levels, words of their names, gaps in the catalog, and revenue at each month end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.invoice import is_real_number, zero_if_null
from ledgerline.operators.lookup import enrich
from ledgerline.operators.tables import last_per_key
from ledgerline.operators.udf import ordered_fold
from ledgerline.plans.common import invoice_log, invoice_records, pruned_value
from ledgerline.session import new_location
from ledgerline.sources.topics import read_table


def smoothed(level: float | None, price: float) -> float:
    """A price level that moves a tenth of the way to each new price."""
    return price if level is None else 0.9 * level + 0.1 * price


def smoothed_unit_price(spark: SparkSession, data_dir: str, fold: Callable[[float | None, float], float] = smoothed) -> DataFrame:
    """Each product's price level after all of its invoices in record order, as ``fold`` makes it from one price after the other."""
    price = F.col("value.orderLine.unitPrice")
    real = is_real_number(price) & (F.abs(price) < float("inf"))
    records = invoice_records(spark, data_dir, "value", fields=["orderLine.productId", "orderLine.unitPrice"])
    priced = records.filter(F.col("value.orderLine.productId").isNotNull() & real).withColumn("productId", F.col("value.orderLine.productId"))
    folded = ordered_fold(priced, "productId", ["offset", "partition"], price, fold, "double")
    return folded.select("productId", F.col("records").alias("prices"), F.col("state").alias("smoothed_price"))


def _live_invoices(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """The current value of every invoice that is not deleted."""
    log = invoice_log(spark, data_dir).filter(F.col("key").isNotNull())
    slim = log.select("key", "partition", "offset", pruned_value(fields).alias("value"))
    return last_per_key(slim, ["value"]).filter(F.col("value").isNotNull())


#: The distinct words of a text between spaces, in capitals, as a table function for SQL.
NAME_WORDS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION name_words(name STRING) RETURNS TABLE(word STRING)
RETURN SELECT explode(array_distinct(filter(split(upper(name), ' '), w -> w <> '')))
"""


def revenue_by_product_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices, units and revenue per word of the product names on current invoices.

    Registers ``name_words``, which SQL can call in a lateral join.
    """
    spark.sql(NAME_WORDS_FUNCTION)
    live = _live_invoices(spark, data_dir, ["productName", "quantite", "total"]).select("value.*")
    return spark.sql(
        """SELECT word, count(*) AS invoices, sum(CAST(coalesce(quantite, 0) AS BIGINT)) AS units, sum(coalesce(total, 0)) AS revenue
           FROM {live}, LATERAL name_words(productName) GROUP BY word""",
        live=live,
    )


def uncatalogued_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on current invoices without a description in the catalog, with the revenue that reports can't name."""
    product, total = F.col("value.orderLine.productId").alias("productId"), zero_if_null(F.col("value.total")).alias("total")
    live = _live_invoices(spark, data_dir, ["total", "orderLine.productId"]).select(product, total).filter(F.col("productId").isNotNull())
    sold = live.groupBy("productId").agg(F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("revenue"))
    catalog = read_table(spark, data_dir, "product_catalog").select("productId", "description", F.lit(True).alias("listed"))
    return enrich(sold, catalog, "productId").filter(F.col("description").isNull()).select(
        "productId", F.coalesce("listed", F.lit(False)).alias("in_catalog"), "invoices", "revenue"
    )


def month_end_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and live invoices per product as the invoice table stood at each month end, kept as a table by month.

    An invoice's state holds from the month of its record to the month before its next one.  Equal spans are summed
    per product before they are laid out by month, so the work grows with the changes, not with invoices times months.
    """
    log = invoice_log(spark, data_dir).filter(F.col("key").isNotNull())
    month = F.to_date(F.date_trunc("month", "timestamp"))
    state = F.struct("offset", "partition", F.col("value").isNotNull().alias("live"), F.col("value.orderLine.productId").alias("productId"), zero_if_null(F.col("value.total")).alias("total"))
    changes = log.select("key", month.alias("month"), state.alias("state")).groupBy("key", "month").agg(F.max("state").alias("state"))
    in_turn = Window.partitionBy("key").orderBy("month")
    months = changes.select("month").distinct()
    last = months.agg(F.max("month")).scalar()
    spans = changes.select(
        F.max("state").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("state"), F.col("month").alias("first"),
        F.coalesce(F.add_months(F.lead("month").over(in_turn), -1), last).alias("last"),
    )
    held = spans.filter(F.col("state.live") & F.col("state.productId").isNotNull()).groupBy("state.productId", "first", "last").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("state.total").alias("revenue")
    )
    by_month = held.withColumn("month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 month")))).join(months, "month", "left_semi")
    path = new_location(spark, "month_end_revenue")
    by_month.groupBy("month", "productId").agg(F.sum("invoices").alias("invoices"), F.sum("revenue").alias("revenue")).write.partitionBy("month").parquet(path)
    return spark.read.schema("productId string, invoices long, revenue double, month date").parquet(path).select("month", "productId", "invoices", "revenue")


_LIVE = """WITH l AS (SELECT key, arg_max_null(value, ("offset", "partition")) AS v FROM invoice_log WHERE key IS NOT NULL GROUP BY key),
v AS (SELECT v.* FROM l WHERE v IS NOT NULL)"""

UNCATALOGUED_SQL = (
    _LIVE
    + """ SELECT v.orderLine.productId AS productId, c.productId IS NOT NULL AS in_catalog, count(*) AS invoices, sum(coalesce(v.total, 0)) AS revenue
FROM v LEFT JOIN product_catalog c ON c.productId = v.orderLine.productId
WHERE v.orderLine.productId IS NOT NULL AND c.description IS NULL GROUP BY ALL"""
)

MONTH_END_SQL = """
WITH r AS (SELECT *, date_trunc('month', "timestamp")::DATE AS m FROM invoice_log WHERE key IS NOT NULL),
s AS (SELECT ms.m AS month, r.key, arg_max_null(r.value, (r."offset", r."partition")) AS v
      FROM (SELECT DISTINCT m FROM r) ms JOIN r ON r.m <= ms.m GROUP BY ALL)
SELECT month, v.orderLine.productId AS productId, count(*) AS invoices, sum(coalesce(v.total, 0)) AS revenue
FROM s WHERE v IS NOT NULL AND v.orderLine.productId IS NOT NULL GROUP BY ALL
"""
