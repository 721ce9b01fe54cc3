"""Folds that depend on order, and the words of product names, against plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.udf import ordered_fold
from ledgerline.plans import product_reports as PR
from tests.frames import assert_same_rows, scale_dir, spark_rows


def test_a_fold_runs_in_order_and_goes_on_from_an_earlier_state(spark):
    rows = [(f"g{i % 7 // 3}", i % 101, i // 101, str(i)) for i in range(3000)]
    fold = lambda text, item: f"{(text or '')[-40:]}>{item}"
    frame = spark.createDataFrame(rows, "grp string, offset int, partition int, item string").repartition(9)
    want = {}
    for grp, _, _, item in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        want[grp] = fold(want.get(grp), item)
    run = lambda d, start=None: ordered_fold(d, "grp", ["offset", "partition"], F.col("item"), fold, "string", start)
    assert {r.grp: r.state for r in run(frame).collect()} == want
    both = run(frame.where("offset >= 50"), run(frame.where("offset < 50")))
    assert {r.grp: r.state for r in both.collect()} == want
    assert {r.grp: r.records for r in both.collect()} == Counter(r[0] for r in rows)
    assert run(frame.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_price_levels_and_words(spark, scale):
    log = spark.read.parquet(f"{scale_dir(scale)}/invoice_log.parquet").dropDuplicates(["topic", "partition", "offset"]).collect()
    levels, live, words = defaultdict(list), {}, defaultdict(list)
    for r in sorted(log, key=lambda r: (r.offset, r.partition)):
        line = r.value and r.value.orderLine
        if line and line.productId is not None and line.unitPrice is not None and math.isfinite(line.unitPrice):
            levels[line.productId].append(line.unitPrice)
        if r.key is not None:
            live[r.key] = r.value
    want = []
    for product, prices in levels.items():
        level = prices[0]
        for price in prices[1:]:
            level = 0.9 * level + 0.1 * price
        want.append((product, len(prices), level))
    assert_same_rows(spark_rows(PR.smoothed_unit_price(spark, scale_dir(scale))), sorted(want), 1)
    for value in filter(None, live.values()):
        for word in {w for w in (value.productName or "").upper().split(" ") if w}:
            words[word].append(value)
    want = [(w, len(v), sum(x.quantite or 0 for x in v), sum((x.total or 0.0) for x in v)) for w, v in words.items()]
    assert_same_rows(spark_rows(PR.revenue_by_product_word(spark, scale_dir(scale))), want, 1)
