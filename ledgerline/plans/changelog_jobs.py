"""String-changelog and product-catalog jobs: latest-value tables, compaction, retention,
successive values, flush coalescing, upserts and insert-only merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.ordered import previous_in_key
from ledgerline.operators.tables import coalesce_updates as coalesce_by_interval
from ledgerline.operators.tables import compact, insert_if_absent, latest_table, trim_by_age_and_size, upsert
from ledgerline.session import new_location
from ledgerline.sources.topics import read_table

RETENTION_AGE = "48 hours"
RETENTION_BYTES = 10_000_000_000
FLUSH_INTERVAL_SECONDS = 10


def kv_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_changelog")


def write_keyed_table(df: DataFrame, path: str, key: str = "key") -> None:
    """Write a table range-partitioned and sorted by key, so Parquet min/max statistics let a
    point or bulk lookup skip every file and row group that cannot hold the key."""
    df.repartitionByRange(key).sortWithinPartitions(key).write.parquet(path)


def lookup(table: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """Bulk key lookup: every requested key with the table's row, null when absent."""
    return keys.join(table, key, "left")


def string_table_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The string changelog materialised as its latest-value table, stored sorted by key for lookups."""
    path = new_location(spark, "string_table_view")
    write_keyed_table(latest_table(kv_changelog(spark, data_dir), ["value", "offset", "timestamp"]), path)
    return spark.read.parquet(path).select("key", "value", "offset", "timestamp")


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The string changelog compacted to each key's last record (deletes kept), written to a new location."""
    path = new_location(spark, "changelog_compact")
    compact(kv_changelog(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path).select("key", "value", "topic", "partition", "offset", "timestamp")


def changelog_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The string changelog trimmed to 48 hours before its newest record and 10 GB per partition."""
    from ledgerline.sources.topics import distinct_records

    df = distinct_records(kv_changelog(spark, data_dir))
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return trim_by_age_and_size(df, RETENTION_AGE, RETENTION_BYTES, size).select(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )


def table_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update of the string table: the key's new value beside its previous one."""
    df = kv_changelog(spark, data_dir).filter(F.col("key").isNotNull())
    d = previous_in_key(df, ["value"])
    return d.select("key", "offset", "timestamp", F.col("value").alias("new_value"), F.col("prev.value").alias("old_value"))


def coalesce_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's last update per 10-second interval, as a cache flushed on that interval would emit."""
    return coalesce_by_interval(kv_changelog(spark, data_dir), FLUSH_INTERVAL_SECONDS)


def updated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog with its updates applied (last update per product wins, null deletes)."""
    catalog = read_table(spark, data_dir, "product_catalog")
    updates = read_table(spark, data_dir, "catalog_updates")
    return upsert(catalog, updates, "productId", "description", stamp_col="updated_at")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog updates applied to the product catalog, written to a new location."""
    path = new_location(spark, "catalog_upsert")
    write_keyed_table(updated_catalog(spark, data_dir), path, "productId")
    return spark.read.parquet(path).select("productId", "description", "category", "updated_at")


def catalog_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product ID used by live invoice records, looked up in the updated catalog."""
    inv = read_table(spark, data_dir, "invoice_log")
    ids = (
        inv.filter(F.col("value").isNotNull() & F.col("value.orderLine.productId").isNotNull())
        .select(F.col("value.orderLine.productId").alias("productId"))
        .distinct()
    )
    cat = updated_catalog(spark, data_dir).select("productId", "description", F.lit(True).alias("found"))
    return lookup(cat, ids, "productId").select(
        "productId", F.coalesce("found", F.lit(False)).alias("found"), "description"
    )


def product_seed_put_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog updates merged insert-only into the catalog: existing products never overwritten."""
    catalog = read_table(spark, data_dir, "product_catalog")
    updates = read_table(spark, data_dir, "catalog_updates")
    return insert_if_absent(catalog, updates, "productId", "description")


_KV_LAST = """l AS (SELECT key, arg_max_null(struct_pack(value := value, "offset" := "offset", "timestamp" := "timestamp",
              topic := topic, "partition" := "partition"), ("offset", "partition")) AS w
      FROM kv_changelog WHERE key IS NOT NULL GROUP BY key)"""

STRING_TABLE_SQL = (
    "WITH " + _KV_LAST + """ SELECT key, w.value AS value, w."offset" AS "offset", w."timestamp" AS "timestamp"
FROM l WHERE w.value IS NOT NULL"""
)

COMPACT_SQL = (
    "WITH " + _KV_LAST + """ SELECT key, w.value AS value, w.topic AS topic, w."partition" AS "partition",
       w."offset" AS "offset", w."timestamp" AS "timestamp" FROM l"""
)

RETENTION_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kv_changelog),
a AS (SELECT * FROM r WHERE "timestamp" >= (SELECT max("timestamp") FROM r) - INTERVAL 48 HOURS),
s AS (SELECT *, sum(coalesce(octet_length(encode(key)), 0) + coalesce(octet_length(encode(value)), 0))
        OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC ROWS UNBOUNDED PRECEDING) AS run FROM a)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM s WHERE run <= 10000000000
"""

TABLE_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM kv_changelog WHERE key IS NOT NULL)
SELECT key, "offset", "timestamp", value AS new_value,
       lag(value) OVER (PARTITION BY key ORDER BY "offset", "partition") AS old_value FROM r
"""

COALESCE_UPDATES_SQL = """
SELECT key, to_timestamp(floor(epoch_us("timestamp") / 10000000) * 10) AS interval_start,
       arg_max_null(value, ("offset", "partition")) AS value, max("offset") AS "offset"
FROM kv_changelog WHERE key IS NOT NULL GROUP BY 1, 2
"""

_UPD = """u AS (SELECT key, arg_max_null(struct_pack(v := value, ts := "timestamp"), ("offset", "partition")) AS w
      FROM catalog_updates WHERE key IS NOT NULL GROUP BY key)"""

CATALOG_UPSERT_SQL = (
    "WITH " + _UPD + """
SELECT coalesce(c.productId, u.key) AS productId,
       CASE WHEN u.key IS NOT NULL THEN u.w.v ELSE c.description END AS description,
       c.category, CASE WHEN u.key IS NOT NULL THEN u.w.ts ELSE c.updated_at END AS updated_at
FROM product_catalog c FULL OUTER JOIN u ON c.productId = u.key
WHERE u.key IS NULL OR u.w.v IS NOT NULL"""
)

CATALOG_LOOKUP_SQL = (
    "WITH " + _UPD + """,
cat AS (SELECT coalesce(c.productId, u.key) AS productId,
               CASE WHEN u.key IS NOT NULL THEN u.w.v ELSE c.description END AS description
        FROM product_catalog c FULL OUTER JOIN u ON c.productId = u.key WHERE u.key IS NULL OR u.w.v IS NOT NULL),
ids AS (SELECT DISTINCT value.orderLine.productId AS productId FROM invoice_log
        WHERE value IS NOT NULL AND value.orderLine.productId IS NOT NULL)
SELECT ids.productId, cat.productId IS NOT NULL AS found, cat.description FROM ids LEFT JOIN cat USING (productId)"""
)

PUT_IF_ABSENT_SQL = """
WITH f AS (SELECT key, arg_min(value, ("offset", "partition")) AS v FROM catalog_updates
           WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key)
SELECT productId, description, 'catalog' AS source FROM product_catalog
UNION ALL SELECT key, v, 'update' FROM f WHERE key NOT IN (SELECT productId FROM product_catalog)
"""
