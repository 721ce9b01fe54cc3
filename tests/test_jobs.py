"""Jobs against DuckDB SQL stating their results and against plain-Python brute force, on the
tables with odd rows (nulls, copies, repeated keys) and the smallest scale."""

import math
import os
import struct

import pytest

from ledgerline.plans import changelog_jobs as C
from ledgerline.plans import invoice_aggregates as A
from ledgerline.plans import invoice_io as IO
from ledgerline.plans import invoice_records as R
from ledgerline.plans import product_reports as PR
from ledgerline.plans import raw_topics as RT
from ledgerline.plans import text_jobs as X
from tests.frames import assert_same_rows, duck, duck_rows, spark_rows

WITH_SQL = [
    (PR.uncatalogued_products, PR.UNCATALOGUED_SQL),
    (PR.month_end_revenue, PR.MONTH_END_SQL),
    (R.line_amount_rekey, R.LINE_AMOUNTS_SQL),
    (R.large_line_filter, R.LARGE_LINES_SQL),
    (R.small_line_filter, R.SMALL_LINES_SQL),
    (R.amount_tier_branch, R.TIER_ROUTING_SQL),
    (R.amount_tier_merge, R.TIER_MERGE_SQL),
    (R.invoice_fanout_values, R.FANOUT_VALUES_SQL),
    (IO.product_description_lookup, IO.PRODUCT_LOOKUP_SQL),
    (IO.event_time_stamp, IO.EVENT_TIME_SQL),
    (IO.invalid_bill_dates, IO.INVALID_BILL_DATES_SQL),
    (IO.contract_check, IO.CONTRACT_CHECK_SQL),
    (IO.quantity_topic_export, IO.QUANTITY_EXPORT_SQL),
    (IO.peek_metrics, IO.PEEK_METRICS_SQL),
    (A.upper_key_grouping, A.UPPER_KEY_GROUPS_SQL),
    (A.line_amount_grouping, A.AMOUNT_GROUPS_SQL),
    (A.global_revenue_reduce, A.GLOBAL_REVENUE_SQL),
    (A.global_revenue_aggregate, A.GLOBAL_REVENUE_SQL),
    (A.revenue_per_unit, A.REVENUE_PER_UNIT_SQL),
    (A.tumbling_revenue, A.TUMBLING_REVENUE_SQL),
    (A.hopping_revenue, A.HOPPING_REVENUE_SQL),
    (A.tumbling_unit_average, A.UNIT_AVERAGE_SQL),
    (A.record_time_tumbling, A.RECORD_TIME_TUMBLING_SQL),
    (A.session_count, A.SESSION_COUNT_SQL),
    (A.record_time_sessions, A.RECORD_TIME_SESSIONS_SQL),
    (A.late_data_grace, A.LATE_GRACE_SQL),
    (A.daily_revenue_by_product, A.DAILY_PRODUCT_SQL),
    (A.tier_revenue_by_day, A.TIER_DAY_SQL),
    (A.revenue_restatement, A.RESTATEMENT_SQL),
    (A.running_global_revenue, A.RUNNING_REVENUE_SQL),
    (A.udaf_fold, A.PRODUCT_FOLD_SQL),
    (RT.ingest_counts, RT.INGEST_COUNTS_SQL),
    (RT.invoice_replay, RT.REPLAY_SQL),
    (X.print_labeled, X.LABELLED_LINES_SQL),
    (X.print_to_file, X.LINES_ONLY_SQL),
    (X.explode_tokens, X.EXPLODE_TOKENS_SQL),
    (X.token_count, X.TOKEN_COUNT_SQL),
    (X.text_upper_relay, X.UPPER_RELAY_SQL),
    (C.string_table_view, C.STRING_TABLE_SQL),
    (C.changelog_compact, C.COMPACT_SQL),
    (C.changelog_retention, C.RETENTION_SQL),
    (C.table_changelog, C.TABLE_CHANGELOG_SQL),
    (C.coalesce_updates, C.COALESCE_UPDATES_SQL),
    (C.catalog_upsert, C.CATALOG_UPSERT_SQL),
    (C.catalog_key_lookup, C.CATALOG_LOOKUP_SQL),
    (C.product_seed_put_if_absent, C.PUT_IF_ABSENT_SQL),
]


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[j.__name__ for j, _ in WITH_SQL])
def test_job_matches_expected_sql(spark, tables, job, sql):
    path, con = tables
    assert_same_rows(spark_rows(job(spark, path)), duck_rows(con, sql))


def _records(spark, path, table):
    rows = spark.read.parquet(os.path.join(path, f"{table}.parquet")).collect()
    return {(r.topic, r.partition, r.offset): r for r in rows}


def test_numeric_topic_decode_brute_force(spark, tables):
    path, _ = tables
    src = _records(spark, path, "numeric_topic")
    got = {(r.topic, r.partition, r.offset): r for r in RT.numeric_topic_decode(spark, path).collect()}
    assert set(got) == set(src)
    fmt = {"quantities": ">i", "token-counts": ">q", "revenue": ">d"}
    for k, s in src.items():
        g = got[k]
        if s.value is None:
            assert g.status == "tombstone"
            continue
        f = fmt[s.topic]
        if len(s.value) != struct.calcsize(f):
            assert g.status == "rejected" and (g.int_value, g.long_value, g.double_value) == (None, None, None)
            continue
        v = struct.unpack(f, bytes(s.value))[0]
        got_v = {"quantities": g.int_value, "token-counts": g.long_value, "revenue": g.double_value}[s.topic]
        assert g.status == "ok" and (got_v == v or (isinstance(v, float) and math.isnan(v) and math.isnan(got_v)))


def test_numeric_topic_latest_brute_force(spark, tables):
    path, _ = tables
    src = [r for r in _records(spark, path, "numeric_topic").values() if r.topic == "revenue"]
    last = {}
    for r in sorted(src, key=lambda r: (r.offset, r.partition)):
        if r.value is not None and len(r.value) != 8:
            continue
        if r.key is None:
            continue
        last[bytes(r.key).decode("utf-8", "replace")] = r
    expected = {k: struct.unpack(">d", bytes(r.value))[0] for k, r in last.items() if r.value is not None}
    got = {r.key: r.revenue for r in RT.numeric_topic_latest(spark, path).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == v or (math.isnan(v) and math.isnan(got[k]))


def _invoices(spark, path):
    return _records(spark, path, "invoice_log")


def _py_amount(value):
    if value is None or value.orderLine is None:
        return None
    n, p = value.orderLine.numUnits, value.orderLine.unitPrice
    return None if n is None or p is None else float(n) * p


def test_fanout_keyed_and_udtf_brute_force(spark, tables):
    path, _ = tables
    expected = []
    for (_, p, o), r in _invoices(spark, path).items():
        if r.value is None:
            continue
        k, ol = r.key, r.value.orderLine
        units = None if ol is None or ol.numUnits is None else float(ol.numUnits)
        price = None if ol is None else ol.unitPrice
        expected += [
            (p, o, 0, None if k is None else k.upper(), _py_amount(r.value)),
            (p, o, 1, None if k is None else k[1:2], units),
            (p, o, 2, None if k is None else k[1:], price),
        ]
    from tests.frames import normalise
    import pandas as pd

    exp = normalise(pd.DataFrame(expected, dtype=object))
    assert_same_rows(spark_rows(R.invoice_fanout_keyed(spark, path)), exp)
    assert_same_rows(spark_rows(IO.udtf_flat_map(spark, path)), exp)


def test_product_name_tokens_brute_force(spark, tables):
    path, _ = tables
    got = {(r.partition, r.offset): r.tokens for r in R.product_name_tokens(spark, path).collect()}
    for (_, p, o), r in _invoices(spark, path).items():
        if r.value is None:
            assert (p, o) not in got
            continue
        name = r.value.productName
        if name is None:
            assert got[(p, o)] is None
            continue
        toks = name.split(" ")
        while len(toks) > 1 and toks[-1] == "":
            toks.pop()
        if toks == [""] and name != "":
            toks = []
        assert got[(p, o)] == toks, name


def test_roundtrip_audit_brute_force(spark, tables):
    path, _ = tables
    got = {(r.partition, r.offset): (r.rejected, list(r.changed)) for r in IO.roundtrip_audit(spark, path).collect()}
    expected = {}
    for (_, p, o), r in _invoices(spark, path).items():
        v = r.value
        if v is None:
            continue
        nums = [("quantite", v.quantite), ("total", v.total)]
        if v.orderLine is not None:
            ol = v.orderLine
            nums += [("orderLine.unitPrice", ol.unitPrice), ("orderLine.totalPrice", ol.totalPrice), ("orderLine.numUnits", ol.numUnits)]
        if any(isinstance(x, float) and math.isnan(x) for _, x in nums):
            expected[(p, o)] = (True, [])
        else:
            changed = sorted(n for n, x in nums if x is None)
            if changed:
                expected[(p, o)] = (False, changed)
    assert got == expected


def test_json_export_law(spark, tables):
    path, _ = tables
    import json

    src = _invoices(spark, path)
    out = IO.json_export(spark, path).collect()
    assert len(out) == len(src)
    for r in out:
        v = src[("invoice-events", r.partition, r.offset)].value if ("invoice-events", r.partition, r.offset) in src else None
        if r.value is None:
            continue
        back = json.loads(r.value)
        assert "null" not in r.value.replace('"null"', "")
        if v is not None:
            assert back.get("factureId") == v.factureId and back.get("quantite") == v.quantite


def test_udf_scalar_agrees_with_built_ins(spark, tables):
    path, _ = tables
    got = {(r.partition, r.offset): r for r in IO.udf_scalar(spark, path).collect()}
    for r in R.line_amount_rekey(spark, path).collect():
        if (r.partition, r.offset) not in got:
            continue
        g = got[(r.partition, r.offset)]
        assert (g.amount is None and r.amount is None) or g.amount == r.amount or (math.isnan(g.amount) and math.isnan(r.amount))
        assert g.new_key == (None if r.key is None else r.key.upper())
        assert g.keep == (r.amount is not None and not math.isnan(r.amount) and r.amount > 2000)


def test_foreach_sink_matches_peek_metrics(spark, tables):
    path, _ = tables
    f = IO.foreach_sink(spark, path).first()
    p = IO.peek_metrics(spark, path).first()
    assert f.records == p.records
    assert (math.isnan(f.amount_sum) and math.isnan(p.amount_sum)) or math.isclose(f.amount_sum, p.amount_sum, rel_tol=1e-9)


def test_quarantine_and_ingest_partition_the_raw_topic(spark, tables):
    path, _ = tables
    typed = {(r.partition, r.offset) for r in RT.json_ingest(spark, path).collect()}
    rejected = {(r.partition, r.offset) for r in RT.json_quarantine(spark, path).collect()}
    raw = {(p, o) for (_, p, o) in _records(spark, path, "invoice_json")}
    assert typed.isdisjoint(rejected) and typed | rejected == raw


def test_replay_bounds_are_per_partition(spark, tables):
    path, _ = tables
    src = _records(spark, path, "invoice_json")
    got = {(r.partition, r.offset) for r in RT.invoice_replay(spark, path, starting_offsets={0: 10}, ending_offsets={1: 20}).collect()}
    expected = {(p, o) for (_, p, o) in src if not (p == 0 and o < 10) and not (p == 1 and o >= 20)}
    assert got == expected


def test_hopping_revenue_is_five_times_tumbling(spark, tables):
    path, _ = tables
    from pyspark.sql import functions as F

    hop = A.hopping_revenue(spark, path).agg(F.sum("revenue"), F.sum("records")).first()
    tum = A.tumbling_revenue(spark, path).agg(F.sum("revenue"), F.sum("records")).first()
    assert hop[1] == 5 * tum[1]
    assert math.isclose(hop[0], 5 * tum[0], rel_tol=1e-9) or (math.isnan(hop[0]) and math.isnan(tum[0]))


def test_upper_key_amount_topic_brute_force(spark, tables):
    path, _ = tables
    got = {(r.src_partition, r.src_offset): (r.key, None if r.value is None else bytes(r.value)) for r in IO.upper_key_amount_write(spark, path).collect()}
    expected = {}
    for (_, p, o), r in _invoices(spark, path).items():
        if r.value is None or r.key is None:
            continue
        a = _py_amount(r.value)
        expected[(p, o)] = (r.key.upper(), None if a is None else struct.pack(">d", a))
    assert got.keys() == expected.keys()
    for k, (key, val) in expected.items():
        gk, gv = got[k]
        assert gk == key
        if val is not None and math.isnan(struct.unpack(">d", val)[0]):
            assert math.isnan(struct.unpack(">d", gv)[0])
        else:
            assert gv == val


def test_processing_time_is_one_instant_per_run(spark, tables):
    path, _ = tables
    from pyspark.sql import functions as F

    out = IO.processing_time_stamp(spark, path)
    stats = out.agg(F.countDistinct("processed_at"), F.count(F.lit(1))).first()
    assert stats[0] == 1 and stats[1] == len(_invoices(spark, path))
