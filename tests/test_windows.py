import datetime

from pyspark.sql import functions as F

from ledgerline.operators.windows import late_flags, windowed, with_stream_time

T0 = datetime.datetime(2024, 1, 1)


def _ts(ms):
    return T0 + datetime.timedelta(milliseconds=ms)


def _fixture(spark):
    rows = [("a", _ts(0), 1, 10.0), ("a", _ts(14999), 2, 20.0), ("b", _ts(15000), 3, 30.0), ("a", _ts(29999), 4, 40.0), ("a", _ts(45000), 5, 50.0)]
    return spark.createDataFrame(rows, "key string, ts timestamp, quantite int, total double")


def _starts(df, col):
    return sorted((int((r.window_start - T0).total_seconds()), r[col]) for r in df.collect())


def test_tumbling(spark):
    out = windowed(_fixture(spark), "ts", "15 seconds", [F.sum("total").alias("revenue")], key=F.lit("1"))
    assert _starts(out, "revenue") == [(0, 30.0), (15, 70.0), (45, 50.0)]


def test_hopping_sums_to_five_times_the_total(spark):
    out = windowed(_fixture(spark), "ts", "15 seconds", [F.sum("total").alias("revenue")], slide="3 seconds")
    got = dict(_starts(out, "revenue"))
    assert len(got) == 19 and sum(got.values()) == 750.0
    assert got[-12] == 10.0 and got[0] == 30.0 and got[15] == 70.0 and got[45] == 50.0


def test_tumbling_unit_average(spark):
    out = windowed(
        _fixture(spark), "ts", "10 seconds", [F.sum("quantite").alias("units"), F.sum("total").alias("revenue")]
    ).withColumn("per_unit", F.col("revenue") / F.col("units"))
    assert sorted((int((r.window_start - T0).total_seconds()), r.units, r.revenue, r.per_unit) for r in out.collect()) == [
        (0, 1, 10.0, 10.0), (10, 5, 50.0, 10.0), (20, 4, 40.0, 10.0), (40, 5, 50.0, 10.0)
    ]


def test_late_records_dropped_by_partition_stream_time(spark):
    # One partition, event seconds 1, 17, 2, 18, 3 in offset order; 15 s windows, 3 s grace.
    rows = [("t", 0, off, _ts(sec * 1000)) for off, sec in enumerate([1, 17, 2, 18, 3])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    flagged = late_flags(with_stream_time(df, "ts", bucket_width=2), "ts", 15, 3)
    late = sorted(int((r.ts - T0).total_seconds()) for r in flagged.filter("late").collect())
    assert late == [3]


def test_stream_time_is_per_partition(spark):
    rows = [("t", 0, 0, _ts(60000)), ("t", 1, 0, _ts(1000)), ("t", 1, 1, _ts(2000))]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp")
    flagged = late_flags(with_stream_time(df, "ts"), "ts", 15, 3)
    assert flagged.filter("late").count() == 0
