import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.invoice import amount_tier, is_real_number
from ledgerline.operators.routing import branch_outputs, fan_out, keep, keep_not, merge, peek, route

EDGE_AMOUNTS = [2000.0, 2000.01, 5000.0, 5000.01, 10000.0, 10000.01, float("nan"), None, -3.5]


def test_tier_boundaries(spark):
    df = spark.createDataFrame([(a,) for a in EDGE_AMOUNTS], "amount double")
    got = [r[0] for r in df.select(amount_tier(F.col("amount"))).collect()]
    assert got == [3, 2, 2, 1, 1, 0, None, None, 3]


def test_route_first_match_and_merge(spark):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(EDGE_AMOUNTS)], "id int, amount double")
    a = F.col("amount")
    real = is_real_number(a)
    routed = route(df, [real & (a > 10000), real & (a > 5000), real & (a > 2000), real & (a <= 2000)])
    assert sorted((r.id, r.branch) for r in routed.collect()) == [(0, 3), (1, 2), (2, 2), (3, 1), (4, 1), (5, 0), (8, 3)]
    tiers = branch_outputs(routed, 4)
    merged = merge(tiers[3], tiers[0], tiers[1])
    assert sorted(r.id for r in merged.collect()) == [0, 3, 4, 5, 8]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64)), max_size=30))
def test_filter_and_complement_partition_rows(spark, amounts):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "id int, amount double")
    pred = is_real_number(F.col("amount")) & (F.col("amount") > 2000)
    kept = {r.id for r in keep(df, pred).collect()}
    rest = {r.id for r in keep_not(df, pred).collect()}
    assert kept.isdisjoint(rest) and kept | rest == set(range(len(amounts)))
    expected = {i for i, a in enumerate(amounts) if a is not None and not math.isnan(a) and a > 2000}
    assert kept == expected


def test_fan_out_numbers_rows(spark):
    df = spark.createDataFrame([("a335", 10, 15.0)], "key string, n int, p double")
    out = fan_out(
        df,
        [{"k": F.upper("key"), "v": F.col("n") * F.col("p")}, {"k": F.lit("x"), "v": F.col("p")}],
        keep_cols=["key"],
    ).collect()
    assert [(r.seq, r.k, r.v) for r in out] == [(0, "A335", 150.0), (1, "x", 15.0)]


def test_peek_observes_without_changing_rows(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None), (3, float("nan"))], "id int, x double")
    observed, obs = peek(df, "t", F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"))
    assert sorted(r.id for r in observed.collect()) == [1, 2, 3]
    assert obs.get["n"] == 3 and math.isnan(obs.get["s"])


def test_ordered_fold_runs_in_record_order(spark):
    from ledgerline.operators.udf import ordered_fold

    rows = [("p", 3, 0, "x"), ("p", 1, 0, "y"), ("p", 2, 1, "z"), ("q", 5, 0, "w")]
    df = spark.createDataFrame(rows, "grp string, offset long, partition int, tag string")
    # A non-commutative fold: concatenation in order.
    folded = ordered_fold(df, "grp", ["offset", "partition"], F.col("tag"), lambda path, tag: (path or "") + tag, "string")
    assert sorted((r.grp, r.state) for r in folded.collect()) == [("p", "yzx"), ("q", "w")]
