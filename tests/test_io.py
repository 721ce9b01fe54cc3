"""Output locations, keyed tables and the broadcast size check."""

from pyspark.sql import functions as F

from ledgerline.operators.lookup import enrich, fits_broadcast
from ledgerline.plans.changelog_jobs import lookup, write_keyed_table
from ledgerline.session import checkpoint_root, new_location


def test_locations_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_location(spark, "job"), new_location(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_broadcast_check_is_bounded(spark):
    small = spark.range(10).select(F.col("id").cast("string").alias("k"), F.lit("x").alias("d"))
    assert fits_broadcast(small, max_rows=10)
    assert not fits_broadcast(small, max_rows=9)
    assert not fits_broadcast(small, max_rows=100, max_bytes=10)


def test_enrich_keeps_every_row_whichever_join(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    dim = spark.createDataFrame([("a", "A")], "k string, d string")
    for broadcast in (True, False, None):
        got = sorted((r.n, r.d) for r in enrich(facts, dim, "k", broadcast=broadcast).collect())
        assert got == [(1, "A"), (2, None), (3, None)]


def test_keyed_table_lookup(spark, tmp_path):
    table = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "key string, v int")
    write_keyed_table(table, str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    keys = spark.createDataFrame([("k7",), ("missing",)], "key string")
    assert sorted((r.key, r.v) for r in lookup(stored, keys).collect()) == [("k7", 7), ("missing", None)]
