"""The product catalog over time: which description was valid when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.invoice import NO_MATCH_DESCRIPTION
from ledgerline.operators.as_of import entry_at, with_end
from ledgerline.operators.releases import differing_parts, first_release, merge_release, releases
from ledgerline.operators.tables import last_per_key, upsert
from ledgerline.plans.common import invoice_records
from ledgerline.session import new_location
from ledgerline.sources.topics import read_table


def description_history(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """(key, entry) with the catalog's rows and all later updates; of equal starts the last update counts.

    An entry without a description is a product that was deleted or never described.
    """

    def entries(key: str, start: str, offset: Column, description: str) -> list[Column]:
        entry = F.struct(F.col(start).alias("valid_from"), offset.cast("long").alias("offset"), F.col(description).alias("description"))
        return [F.col(key).alias("key"), entry.alias("entry")]

    changed = updates.filter(F.col("key").isNotNull()).select(*entries("key", "timestamp", F.col("offset"), "value"))
    return catalog.select(*entries("productId", "updated_at", F.lit(-1), "description")).unionByName(changed.distinct())


def description_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice record with the product description that was valid at its record time.

    The history is kept as a table with the interval in which each description was valid.
    """
    path = new_location(spark, "description_history")
    history = description_history(read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "catalog_updates"))
    with_end(history).select("key", "entry.*", "valid_to").write.parquet(path)
    kept = spark.read.parquet(path).select("key", F.struct("valid_from", "offset", "description").alias("entry"))
    records = invoice_records(spark, data_dir, "key", "timestamp", "value", fields=["orderLine.productId"]).filter(F.col("value").isNotNull())
    products = records.select("partition", "offset", "key", "timestamp", F.col("value.orderLine.productId").alias("productId"))
    return entry_at(products, kept, F.col("productId"), F.col("timestamp")).select(
        *products.columns, F.coalesce("entry.description", F.lit(NO_MATCH_DESCRIPTION)).alias("description"), "entry.valid_from"
    )


#: The release that holds the catalog before any update.
START = "start"


def deciding_updates(updates: DataFrame) -> DataFrame:
    """(month, productId, value, timestamp, offset, partition): the updates that change a product's state in a UTC month.

    A month's last update of a product by offset decides, unless one from an earlier month has a later offset.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    dated = updates.filter(F.col("key").isNotNull()).withColumn("month", F.trunc(day, "month"))
    last = last_per_key(dated, ["value", "timestamp", "offset", "partition"], ("month", "key"))
    order = F.struct("offset", "partition")
    before = F.max(order).over(Window.partitionBy("key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    return last.withColumn("before", before).filter(F.col("before").isNull() | (F.col("before") < order)).drop("before").withColumnRenamed("key", "productId")


def release_catalog(catalog: DataFrame, updates: DataFrame, root: str) -> list[str]:
    """Release the catalog under ``root`` for every month with updates; returns all releases in order.

    Releases that exist already stand, so a run that stopped or has new months goes on where the last one ended.
    """
    spark = catalog.sparkSession
    path = new_location(spark, "deciding_updates")
    deciding_updates(updates).write.partitionBy("month").parquet(path)
    deciding = spark.read.schema("productId string, value string, timestamp timestamp, offset long, partition int, month date").parquet(path)
    done, order = releases(spark, root), [START]
    if START not in done:
        first_release(catalog, root, START, "productId")
    for (month,) in deciding.select("month").distinct().orderBy("month").collect():
        changes = deciding.filter(F.col("month") == month)
        if str(month) not in done:
            merge_release(
                spark, root, order[-1], str(month), "productId", changes,
                lambda rows: upsert(rows, changes, "productId", "description", change_key="productId", stamp_col="updated_at"),
            )
        order.append(str(month))
    return order


def release_differences(spark: SparkSession, root: str, order: list[str]) -> DataFrame:
    """The products that each release in ``order`` adds, removes or describes in another way than the one before."""

    def state(rows: DataFrame, release: str, name: str) -> DataFrame:
        return rows.select(F.lit(release).alias("release"), "productId", F.struct("description").alias(name))

    columns = "release string, productId string, {} struct<description: string>"
    old, new = (spark.createDataFrame([], columns.format(name)) for name in ("old", "new"))
    for before, release in zip(order, order[1:]):
        replaced, written = differing_parts(spark, root, before, release)
        old, new = old.unionByName(state(replaced, release, "old")), new.unionByName(state(written, release, "new"))
    both = old.join(new, ["release", "productId"], "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "release", "productId", change.alias("change"), F.col("old.description").alias("old_description"), F.col("new.description").alias("new_description")
    )


def catalog_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog released month by month from its updates, and what each release adds, changes and removes."""
    root = new_location(spark, "catalog_releases")
    order = release_catalog(read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "catalog_updates"), root)
    changes = release_differences(spark, root, order)
    return changes.select(F.col("release").cast("date").alias("month"), "productId", "change", "old_description", "new_description")


RELEASE_CHANGES_SQL = """
WITH u AS (SELECT key, value, ("offset", "partition") AS o, date_trunc('month', make_timestamp(epoch_us("timestamp")))::DATE AS m
           FROM catalog_updates WHERE key IS NOT NULL),
s AS (SELECT ms.m AS month, u.key, arg_max_null(u.value, u.o) AS d
      FROM (SELECT DISTINCT m FROM u) ms JOIN u ON u.m <= ms.m GROUP BY ALL),
b AS (SELECT s.month, s.key AS productId, s.d AS new_description, s.d IS NOT NULL AS now,
             lag(s.month) OVER w IS NULL AS first, lag(s.d) OVER w AS before FROM s WINDOW w AS (PARTITION BY s.key ORDER BY s.month)),
c AS (SELECT b.month, productId, CASE WHEN first THEN p.productId IS NOT NULL ELSE b.before IS NOT NULL END AS was, now,
             CASE WHEN first THEN p.description ELSE b.before END AS old_description, new_description
      FROM b LEFT JOIN product_catalog p USING (productId))
SELECT month, productId, CASE WHEN NOT was THEN 'added' WHEN NOT now THEN 'removed' ELSE 'changed' END AS change,
       old_description, new_description
FROM c WHERE was <> now OR was AND old_description IS DISTINCT FROM new_description
"""

DESCRIPTION_AS_OF_SQL = """
WITH h AS (SELECT productId AS k, updated_at AS valid_from, -1 AS o, description AS d FROM product_catalog
           UNION ALL SELECT DISTINCT key, "timestamp", "offset", value FROM catalog_updates WHERE key IS NOT NULL),
r AS (SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", key, "timestamp", value.orderLine.productId AS productId
      FROM invoice_log WHERE value IS NOT NULL),
m AS (SELECT r."partition", r."offset", arg_max_null(struct_pack(f := h.valid_from, d := h.d), (h.valid_from, h.o)) AS e
      FROM r JOIN h ON h.k = r.productId AND h.valid_from <= r."timestamp" GROUP BY ALL)
SELECT r."partition", r."offset", r.key, r."timestamp", r.productId, coalesce(m.e.d, 'Pas de valeurs correspondantes') AS description,
       m.e.f AS valid_from
FROM r LEFT JOIN m ON m."partition" = r."partition" AND m."offset" = r."offset"
"""
