"""JSON ingest against a plain-Python classifier, plus hand-written payloads."""

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.json_codec import classify_and_parse, field_presence_violations, to_json_payload
from ledgerline.plans.raw_topics import ingest_invoice_json
from ledgerline.schemas import INVOICE, SPREAD_INVOICE_COLUMNS

TOP = [("factureId", "s"), ("productName", "s"), ("quantite", "i"), ("total", "d")]
LINE = [("orderLineId", "s"), ("productId", "s"), ("billDate", "s"), ("shipdate", "s"), ("unitPrice", "d"), ("totalPrice", "d"), ("numUnits", "i")]
JSON_NUMBER = __import__("re").compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


class Rejected(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def _value(obj, name, kind, lenient):
    if name not in obj or obj[name] is None:
        return None if kind == "s" else 0
    v = obj[name]
    if kind == "s":
        if isinstance(v, str):
            return v
        raise Rejected("wrong_type")
    if isinstance(v, bool):
        raise Rejected("wrong_type")
    if isinstance(v, str):
        if not (lenient and JSON_NUMBER.fullmatch(v)):
            raise Rejected("wrong_type")
        v = float(v)
    if kind == "d":
        if isinstance(v, (int, float)):
            return float(v)
        raise Rejected("wrong_type")
    if isinstance(v, int) and not isinstance(v, bool):
        if -(2**31) <= v < 2**31:
            return v
        raise Rejected("wrong_type")
    if lenient and isinstance(v, float) and math.isfinite(v):
        t = int(v)
        if -(2**31) <= t < 2**31:
            return t
    raise Rejected("wrong_type")


def classify_in_python(raw, lenient=False):
    """(tombstone, reason, values) for one payload."""
    if raw is None or raw == b"null":
        return True, None, None
    if len(raw) == 0:
        return False, "empty", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return False, "not_utf8", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, "malformed", None
    if not isinstance(obj, dict):
        return False, "malformed", None
    try:
        vals = {n: _value(obj, n, k, lenient) for n, k in TOP}
        line = obj.get("orderLine")
        if line is not None and not isinstance(line, dict):
            raise Rejected("wrong_type")
        vals["has_order_line"] = line is not None
        for n, k in LINE:
            vals[n] = _value(line, n, k, lenient) if line is not None else None
    except Rejected as r:
        return False, str(r), None
    return False, None, vals


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("lenient", [False, True])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ingest_matches_python_classifier(spark, lenient, scale):
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "invoice_json.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    raw = spark.read.parquet(path)
    got = {(r.partition, r.offset): r for r in ingest_invoice_json(raw, lenient=lenient).collect()}
    src = {(r.partition, r.offset): r for r in raw.collect()}
    assert set(got) == set(src)
    for pos, s in src.items():
        tomb, reason, vals = classify_in_python(None if s.value is None else bytes(s.value), lenient)
        g = got[pos]
        assert g.tombstone == tomb, pos
        assert g.reason == reason, (pos, bytes(s.value)[:120])
        if vals is not None:
            for c in SPREAD_INVOICE_COLUMNS:
                assert _eq(g[c], vals[c]), (pos, c, g[c], vals[c])
        if reason is not None:
            assert bytes(g.raw) == bytes(s.value)


# Hand-written payloads, made up for the test.
CASES = [
    (b'{"factureId":"a1","extra":{"deep":[1,2]},"quantite":2,"total":3.5,"orderLine":null}', None),
    (b'{"factureId":"a1"}', None),
    (None, None),
    (b"null", None),
    (b"{bad", "malformed"),
    (b"", "empty"),
    (b'{"quantite":"3"}', "wrong_type"),
    (b'{"quantite":3.0}', "wrong_type"),
    (b'{"total":NaN}', "malformed"),
    (b'{"total":1} {"total":2}', "malformed"),
    (b'{"total":1},{"total":2}', "malformed"),
    (b"[1,2]", "malformed"),
    (b'\xff{"total":1}', "not_utf8"),
    (b'{"orderLine":5}', "wrong_type"),
    (b'{"total":{"v":1}}', "wrong_type"),
    (b'{"Total":"x"}', None),
    (b' {"total": 1e2 }\n', None),
]


def test_hand_written_payloads(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "offset long, value binary")
    got = {r.offset: r for r in classify_and_parse(df).collect()}
    for i, (payload, reason) in enumerate(CASES):
        assert got[i].reason == reason, payload
    assert got[0].quantite == 2 and got[0].has_order_line is False and got[0].numUnits is None
    assert got[1].quantite == 0 and got[1].total == 0.0 and got[1].productName is None
    assert got[2].tombstone and got[3].tombstone and got[2].factureId is None
    assert got[16].total == 100.0


def test_lenient_coercions(spark):
    payloads = [b'{"quantite":"3","total":"2.5"}', b'{"quantite":3.7}', b'{"quantite":-3.7}', b'{"quantite":"x"}']
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "offset long, value binary")
    got = {r.offset: r for r in classify_and_parse(df, lenient=True).collect()}
    assert (got[0].quantite, got[0].total) == (3, 2.5)
    assert got[1].quantite == 3 and got[2].quantite == -3
    assert got[3].reason == "wrong_type"


def test_export_round_trips_through_strict_ingest(spark):
    rows = [({"factureId": "a1", "productName": None, "quantite": 2, "total": 3.25,
              "orderLine": {"orderLineId": "l", "productId": "p", "billDate": "1/2/2024", "shipdate": None,
                            "unitPrice": 1.5, "totalPrice": 3.0, "numUnits": 2}},),
            ({"factureId": None, "productName": "x", "quantite": 1, "total": 1e20, "orderLine": None},),
            (None,)]
    df = spark.createDataFrame(rows, f"value {INVOICE.simpleString()}")
    exported = df.select("value", F.encode(to_json_payload(F.col("value")), "UTF-8").alias("payload"))
    text = [r.payload for r in exported.collect()]
    assert text[2] is None and b"null" not in text[0] and b"orderLine" not in text[1]
    back = classify_and_parse(exported, "payload").collect()
    assert [r.reason for r in back] == [None, None, None]
    assert back[0].shipdate is None and back[0].numUnits == 2 and back[1].total == 1e20 and back[2].tombstone


def test_field_presence_counts(spark):
    payloads = [b'{"quantite":null,"total":1,"orderLine":{"billDate":null}}', b'{"orderLine":"x"}', b"{bad", None, b"null"]
    df = spark.createDataFrame([(p,) for p in payloads], "value binary")
    got = {r.field: (r.violations, r.checked) for r in field_presence_violations(df).collect()}
    assert got["quantite"] == (2, 2) and got["total"] == (1, 2) and got["orderLine"] == (0, 2)
    assert got["orderLine.billDate"] == (1, 1) and got["orderLine.numUnits"] == (1, 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_presence_counts_match_python(spark, scale):
    from ledgerline.sources.topics import distinct_records

    path = os.path.join(os.environ["TEST_DATA_DIR"], scale, "invoice_json.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {scale} tables")
    raw = spark.read.parquet(path)
    got = {r.field: (r.violations, r.checked) for r in field_presence_violations(distinct_records(raw)).collect()}
    seen = {}
    for r in raw.collect():
        seen[(r.topic, r.partition, r.offset)] = r.value
    counts = {f: [0, 0] for f in ["quantite", "total", "orderLine", "orderLine.billDate", "orderLine.unitPrice", "orderLine.totalPrice", "orderLine.numUnits"]}
    for value in seen.values():
        if value is None or bytes(value) == b"null":
            continue
        try:
            obj = json.loads(bytes(value).decode("utf-8"), parse_constant=_reject_constant)
        except (UnicodeDecodeError, ValueError):
            continue
        if not isinstance(obj, dict):
            continue
        for f in ("quantite", "total", "orderLine"):
            counts[f][1] += 1
            counts[f][0] += obj.get(f) is None
        line = obj.get("orderLine")
        if isinstance(line, dict):
            for f in ("billDate", "unitPrice", "totalPrice", "numUnits"):
                counts[f"orderLine.{f}"][1] += 1
                counts[f"orderLine.{f}"][0] += line.get(f) is None
    assert got == {f: tuple(v) for f, v in counts.items()}


def test_one_object_and_nothing_else(spark):
    payloads = [b'{"factureId":"a"}] {"b":1}', b'{"factureId":"a"}} {"b":1}', b'{"factureId":"a","factureId":"b"}', b'{"quantite":"3\\n"}', b'{"quantite":"3"}']
    df = spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(payloads)], "i int, value binary")
    got = {r.i: r.reason for r in classify_and_parse(df, lenient=True).select("i", "reason").collect()}
    assert got == {0: "malformed", 1: "malformed", 2: None, 3: "wrong_type", 4: None}


def test_a_key_that_is_not_text_does_not_stop_the_job(spark):
    row = (bytearray(b"a\xff"), bytearray(b'{"factureId":"a"}'), "invoices", 0, 1, None)
    df = spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [(r.key, r.status) for r in ingest_invoice_json(df).collect()] == [("a\ufffd", "accepted")]


def test_numeric_quarantine_keeps_the_rejected_records(spark, tmp_path):
    from ledgerline.plans.raw_topics import numeric_topic_decode

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    decoded = numeric_topic_decode(spark, data, f"{tmp_path}/rejected")
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    same = rejected.join(decoded.filter("status = 'rejected'"), ["topic", "partition", "offset"])
    assert rejected.count() == same.count() == decoded.filter("status = 'rejected'").count() > 0
    assert rejected.filter("value is null").count() == 0
