import datetime

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.binary import (
    decode_float64,
    decode_int32,
    decode_int64,
    encode_float64,
    encode_int32,
    encode_int64,
)
from ledgerline.functions.dates import midnight_utc, parse_day_month_year
from ledgerline.functions.text import char_at, drop_leading, labelled_line, split_dropping_trailing


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("a,b,a", ["a", "b", "a"]),
        ("a,,b,,", ["a", "", "b"]),
        (" a", [" a"]),
        ("", [""]),
        (",,", []),
        (",a", ["", "a"]),
        (None, None),
    ],
)
def test_split_like_java(spark, text, expected):
    assert _one(spark, split_dropping_trailing(F.col("s"), ","), text) == expected


def test_split_on_space_keeps_non_breaking_space(spark):
    assert _one(spark, split_dropping_trailing(F.col("s"), " "), " a b  c ") == ["", "a b", "", "c"]
    assert _one(spark, split_dropping_trailing(F.col("s"), " "), "   ") == []


def test_code_point_slices(spark):
    assert _one(spark, drop_leading(F.col("s"), 2), "a335") == "35"
    assert _one(spark, drop_leading(F.col("s"), 2), "a") == ""
    assert _one(spark, drop_leading(F.col("s"), 1), "ßéx") == "éx"
    assert _one(spark, char_at(F.col("s"), 1), "a335") == "3"
    assert _one(spark, char_at(F.col("s"), 1), "a") == ""
    assert _one(spark, drop_leading(F.col("s"), 2), None) is None


def test_full_unicode_upper(spark):
    assert _one(spark, F.upper("s"), "straße ﬁlaire") == "STRASSE FILAIRE"


def test_labelled_line_writes_null(spark):
    df = spark.createDataFrame([("k", None), (None, "v")], "k string, v string")
    got = [r[0] for r in df.select(labelled_line("text", F.col("k"), F.col("v"))).collect()]
    assert got == ["[text]: k, null", "[text]: null, v"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20/09/2010", datetime.date(2010, 9, 20)),
        ("12/2/2012", datetime.date(2012, 2, 12)),
        ("31/02/2012", None),
        ("00/01/2024", None),
        ("", None),
        (" 05/03/2024", None),
        ("05/03/2024 10:00", None),
        ("5/3/24", None),
        ("2024-03-05", None),
        (None, None),
    ],
)
def test_strict_day_month_year(spark, text, expected):
    assert _one(spark, parse_day_month_year(F.col("s")), text) == expected


def test_midnight_utc_is_session_zone_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("20/09/2010",)], "s string")
        micros = df.select(F.unix_micros(midnight_utc(parse_day_month_year(F.col("s"))))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == 1284940800 * 1_000_000


def test_big_endian_encodings(spark):
    df = spark.createDataFrame([(-2, 3, 150.0)], "i int, l long, d double")
    row = df.select(
        F.hex(encode_int32(F.col("i"))), F.hex(encode_int64(F.col("l"))), F.hex(encode_float64(F.col("d")))
    ).first()
    assert tuple(row) == ("FFFFFFFE", "0000000000000003", "4062C00000000000")


def test_big_endian_round_trip_and_width_checks(spark):
    df = spark.createDataFrame(
        [(-2147483648, -(2**63), float("nan")), (2147483647, 2**63 - 1, -0.5), (0, 0, 1e300)],
        "i int, l long, d double",
    )
    back = df.select(
        decode_int32(encode_int32(F.col("i"))).alias("i"),
        decode_int64(encode_int64(F.col("l"))).alias("l"),
        decode_float64(encode_float64(F.col("d"))).alias("d"),
    ).collect()
    src = df.collect()
    for a, b in zip(src, back):
        assert a["i"] == b["i"] and a["l"] == b["l"]
        assert (a["d"] != a["d"] and b["d"] != b["d"]) or a["d"] == b["d"]
    short = spark.createDataFrame([(bytearray(b"\x00\x01\x02"),)], "b binary")
    assert short.select(decode_int32(F.col("b")), decode_int64(F.col("b")), decode_float64(F.col("b"))).first() == (None, None, None)
