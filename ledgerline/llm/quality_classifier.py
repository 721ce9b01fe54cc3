"""Document quality scores learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.additive_model import AdditiveModel

#: Labelled documents the model is fitted on, at most; they are drawn evenly by a hash of their ids.
TRAINING_ROWS = 20_000
#: Documents scoring lower are not kept.
KEEP_SCORE = 0.7

_KINDS = np.zeros(256, np.int8)
for _kind, _members in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#*$%&|<>", b"/\\=+~^@_[]{}`", b" \t\n\r\x0b\x0c"), 1
):
    _KINDS[list(_members)] = _kind
_KINDS[128:] = 8


def text_features(text: str | None) -> list[float]:
    """Length, word and line repetition, and shares of character kinds; an empty text has zeros."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * 14
    lines = [x for x in data.split(b"\n") if x.strip()]
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=9)
    letters = len(data) - kinds[7]
    pairs = len(set(zip(words, words[1:]))) + 1
    return [
        np.log1p(len(words)),
        letters / len(words),
        *(kinds[[1, 2, 3, 4, 5, 6, 8]] / letters),
        len(set(words)) / len(words),
        pairs / len(words),
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        max(map(len, words)) ** 0.5,
    ]


def _matrix(texts: list[str | None]) -> np.ndarray:
    return np.array([text_features(x) for x in texts], float).reshape(len(texts), 14)


def fit_quality_model(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on the text of documents (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    At most ``rows`` labelled ids are used; null ids and labels are left out, and an id with both
    labels counts as 0.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(_matrix(batch["text"].to_pylist())), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], values], ["doc_id", "quality", "features"])

    # ``chosen`` holds two numbers for each of at most ``rows`` ids, so it is small enough to broadcast.
    known = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text")
        .mapInArrow(measure, "doc_id long, quality int, features array<double>")
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    features = np.array(known["features"].tolist(), float).reshape(len(known), 14)
    order = np.lexsort((*features.T, known["doc_id"]))
    return AdditiveModel().fit(features[order], known["quality"].to_numpy(float)[order])


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """``documents`` with ``quality_score``, 0 to 1, judged by the whole text alone; null counts as empty.

    A column of that name is replaced; all others are kept.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(_matrix(texts.to_pylist())))

    return documents.withColumn("quality_score", score(F.col("text").cast("string")))


def _bucket(divisor: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out quarter's labels."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_bucket(4) != 2)
    scored = score_quality(documents.select("doc_id", "text"), fit_quality_model(documents, labels))
    return scored.select(
        "doc_id",
        F.coalesce(_bucket(4) == 2, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
