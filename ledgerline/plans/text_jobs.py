"""Text-topic jobs: labelled printing, relays, token explosion and token counts."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.binary import encode_int64
from ledgerline.functions.text import labelled_line, split_dropping_trailing
from ledgerline.session import new_location
from ledgerline.sources.topics import distinct_records, read_table

TEXT_LABEL = "text"
TOKEN_SEPARATOR = ","


def text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, data_dir, "text_topic"))


def labelled_lines(df: DataFrame, label: str) -> DataFrame:
    """``[label]: key, value`` per record (null written as ``null``), with the record position."""
    return df.select("partition", "offset", labelled_line(label, F.col("key"), F.col("value")).alias("line"))


def print_lines(lines: DataFrame, stream=None) -> None:
    """Print each line from the task that holds it (the console sink of a batch job)."""

    def emit(rows):
        out = stream or sys.stderr
        for r in rows:
            print(r["line"], file=out)

    lines.select("line").foreachPartition(emit)


def print_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text record rendered as a labelled line and printed to the console."""
    lines = labelled_lines(text_records(spark, data_dir), TEXT_LABEL)
    print_lines(lines)
    return lines


def print_to_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled lines of every text record written to text files, returned as read back."""
    path = new_location(spark, "print_to_file")
    labelled_lines(text_records(spark, data_dir), TEXT_LABEL).select("line").write.text(path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def text_upper_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text records relayed to a target folder with their values upper-cased (full Unicode mapping)."""
    path = new_location(spark, "text_upper_relay")
    text_records(spark, data_dir).select(
        "key", F.upper("value").alias("value"), F.lit("text-upper").alias("topic"), "partition", "offset", "timestamp"
    ).write.parquet(path)
    return spark.read.parquet(path).select("partition", "offset", "key", "value")


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma-separated token of each text line, with its 0-based position."""
    recs = text_records(spark, data_dir).filter(F.col("value").isNotNull())
    return recs.select(
        "partition",
        "offset",
        "key",
        F.posexplode(split_dropping_trailing(F.col("value"), TOKEN_SEPARATOR)).alias("seq", "token"),
    ).select("partition", "offset", F.col("seq").cast("int").alias("seq"), "key", "token")


def token_counts(df: DataFrame) -> DataFrame:
    """Occurrences of every upper-cased comma-separated token (null values skipped)."""
    tokens = df.filter(F.col("value").isNotNull()).select(
        F.explode(split_dropping_trailing(F.upper("value"), TOKEN_SEPARATOR)).alias("token")
    )
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts published as a topic (key = token, value = 8-byte big-endian count), read back."""
    path = new_location(spark, "token_count")
    token_counts(text_records(spark, data_dir)).select(
        F.encode("token", "UTF-8").alias("key"), encode_int64(F.col("count")).alias("value")
    ).write.parquet(path)
    return spark.read.parquet(path).select(
        F.decode("key", "UTF-8").alias("token"), F.conv(F.hex("value"), 16, -10).cast("long").alias("count")
    )


_T = 'WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM text_topic)'

LABELLED_LINES_SQL = (
    _T
    + """ SELECT "partition", "offset", '[text]: ' || coalesce(key, 'null') || ', ' || coalesce(value, 'null') AS line FROM r"""
)

LINES_ONLY_SQL = _T + """ SELECT '[text]: ' || coalesce(key, 'null') || ', ' || coalesce(value, 'null') AS line FROM r"""

_SPLIT = """CASE WHEN {v} = '' THEN [''] WHEN regexp_full_match({v}, ',+') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace({v}, ',+$', ''), ',') END"""

EXPLODE_TOKENS_SQL = (
    _T
    + f""", s AS (SELECT "partition", "offset", key, {_SPLIT.format(v='value')} AS toks FROM r WHERE value IS NOT NULL)
SELECT "partition", "offset", CAST(i - 1 AS INT) AS seq, key, toks[i] AS token
FROM s, range(1, len(toks) + 1) t(i)"""
)

# DuckDB's upper() keeps ß and ﬁ as single characters; Java's full mapping expands them.
_UPPER = "upper(replace(replace(value, 'ß', 'SS'), 'ﬁ', 'FI'))"

TOKEN_COUNT_SQL = (
    _T
    + f""", u AS (SELECT {_UPPER} AS value FROM r WHERE value IS NOT NULL),
s AS (SELECT {_SPLIT.format(v='value')} AS toks FROM u)
SELECT tok AS token, count(*) AS count FROM (SELECT unnest(toks) AS tok FROM s) GROUP BY 1"""
)

UPPER_RELAY_SQL = _T + f""" SELECT "partition", "offset", key, {_UPPER} AS value FROM r"""
