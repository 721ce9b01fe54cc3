import datetime

from pyspark.sql import functions as F

from ledgerline.operators.tables import (
    coalesce_updates,
    compact,
    insert_if_absent,
    last_per_key,
    latest_table,
    trim_by_age_and_size,
    upsert,
)

T0 = datetime.datetime(2024, 1, 1, 0, 0, 0)
SCHEMA = "key string, value string, topic string, partition int, offset long, timestamp timestamp"


def _changelog(spark, pairs, partition=0):
    rows = [(k, v, "t", partition, i, T0 + datetime.timedelta(seconds=i)) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA)


# In order: a=10, b=5, a=7, b=null, null=9, c=1, c=null, c=2
CHANGES = [("a", "10"), ("b", "5"), ("a", "7"), ("b", None), (None, "9"), ("c", "1"), ("c", None), ("c", "2")]


def test_latest_table_applies_deletes_and_reinserts(spark):
    table = latest_table(_changelog(spark, CHANGES), ["value", "offset"])
    assert sorted((r.key, r.value) for r in table.collect()) == [("a", "7"), ("c", "2")]


def test_compaction_keeps_delete_markers_and_the_table(spark):
    df = _changelog(spark, CHANGES)
    compacted = compact(df)
    assert sorted((r.key, r.value) for r in compacted.collect()) == [("a", "7"), ("b", None), ("c", "2")]
    before = sorted(tuple(r) for r in latest_table(df, ["value"]).collect())
    after = sorted(tuple(r) for r in latest_table(compacted, ["value"]).collect())
    assert before == after


def test_copies_do_not_change_the_latest_value(spark):
    df = _changelog(spark, CHANGES)
    doubled = df.unionByName(df)
    def rows(d):
        return sorted((repr(r.key), repr(r.value)) for r in last_per_key(d, ["value"]).collect())

    assert rows(doubled) == rows(df)


def test_insert_if_absent(spark):
    base = spark.createDataFrame([("x", "old")], "productId string, description string")
    changes = _changelog(spark, [("x", "new"), ("y", None), ("y", "1"), ("y", "2"), ("z", None)])
    got = sorted(tuple(r) for r in insert_if_absent(base, changes, "productId", "description").collect())
    assert got == [("x", "old", "catalog"), ("y", "1", "update")]


def test_upsert_overwrites_deletes_and_inserts(spark):
    base = spark.createDataFrame(
        [("x", "old", "cat", T0), ("gone", "bye", "cat", T0), ("kept", "same", "cat", T0)],
        "productId string, description string, category string, updated_at timestamp",
    )
    changes = _changelog(spark, [("x", "mid"), ("gone", None), ("new", ""), ("x", "last"), (None, "ignored")])
    got = {r.productId: r for r in upsert(base, changes, "productId", "description", stamp_col="updated_at").collect()}
    assert set(got) == {"x", "kept", "new"}
    assert (got["x"].description, got["x"].category, got["x"].updated_at) == ("last", "cat", T0 + datetime.timedelta(seconds=3))
    assert (got["new"].description, got["new"].category) == ("", None)
    assert got["kept"].updated_at == T0


def test_coalesce_updates_last_per_interval(spark):
    rows = [("k", "a", "t", 0, 0, T0), ("k", "b", "t", 0, 1, T0 + datetime.timedelta(seconds=9)),
            ("k", None, "t", 0, 2, T0 + datetime.timedelta(seconds=10)), ("j", "z", "t", 1, 0, T0)]
    got = sorted(tuple(r) for r in coalesce_updates(spark.createDataFrame(rows, SCHEMA), 10).collect())
    assert got == [("j", T0, "z", 0), ("k", T0, "b", 1), ("k", T0 + datetime.timedelta(seconds=10), None, 2)]


def test_trim_by_age_and_size_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for p in range(2):
        for off in range(300):
            v = None if rnd.random() < 0.1 else "x" * rnd.randint(0, 9)
            rows.append((f"k{rnd.randint(0, 20)}", v, "t", p, off * 2, T0 + datetime.timedelta(hours=rnd.randint(0, 100))))
    df = spark.createDataFrame(rows, SCHEMA)
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    got = sorted((r.partition, r.offset) for r in trim_by_age_and_size(df, "48 hours", 400, size, bucket_width=16).collect())
    newest = max(r[5] for r in rows)
    expected = []
    for p in range(2):
        aged = sorted((r for r in rows if r[3] == p and r[5] >= newest - datetime.timedelta(hours=48)), key=lambda r: -r[4])
        total = 0
        for r in aged:
            total += len(r[0].encode()) + (len(r[1].encode()) if r[1] is not None else 0)
            if total <= 400:
                expected.append((p, r[4]))
    assert got == sorted(expected)
