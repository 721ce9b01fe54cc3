"""Language identification with hyperdimensional letter vectors.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into one vector by
rotating each letter's vector by its place and multiplying them.  A text is the sum of its trigram
vectors, a language the sum of its texts' directions, and a text is in the language whose vector
has the smallest angle to its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hashing import mix

DIMENSIONS = 1024
#: Letters share this many vectors; ASCII letters have their own.
LETTERS = 512
UNKNOWN = "und"
#: Trigram vectors bound at once.
_BLOCK = 4096

_signs = mix(np.arange(LETTERS * DIMENSIONS // 64, dtype=np.uint64), 11).view(np.uint8)
_ROTATED = [
    np.roll(np.unpackbits(_signs).astype(np.int8).reshape(LETTERS, DIMENSIONS) * 2 - 1, place, axis=1) for place in range(3)
]
_NO_LETTER = re.compile(r"[\W\d_]+")


def text_vector(text: str | None) -> np.ndarray | None:
    """The direction of a text's trigrams, word boundaries included; None for a text without letters."""
    letters = _NO_LETTER.sub(" ", text or "").strip().lower()
    # Signs such as ² and ½ are no letters either.
    if not any(map(str.isalpha, letters)):
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(codes < 128, codes, 128 + codes % (LETTERS - 128)).astype(np.int64)
    trigrams, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(trigrams), _BLOCK):
        own = trigrams[at : at + _BLOCK]
        bound = _ROTATED[2][own // LETTERS**2] * _ROTATED[1][own // LETTERS % LETTERS] * _ROTATED[0][own % LETTERS]
        total += counts[at : at + _BLOCK].astype(np.float32) @ bound.astype(np.float32)
    return total / max(float(np.linalg.norm(total)), 1e-9)


def learn_languages(documents: DataFrame) -> dict[str, np.ndarray]:
    """One vector for every language of ``documents`` (text, lang), summed over all of them; null languages are left out."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                vector = text_vector(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(float)
        # Whole numbers add up to the same vector in any order.
        vectors = [np.round(v * 2**20).astype(np.int64) for v in sums.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array(vectors, pa.list_(pa.int64()))], ["lang", "vector"]
        )

    known = documents.where("lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    parts = known.mapInArrow(bundle, "lang string, vector array<long>").select("lang", F.posexplode("vector"))
    sums = parts.groupBy("lang", "pos").agg(F.sum("col").alias("n")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "n")))["n"])
    found = {lang: np.array(vector, float) for lang, vector in sums.collect()}
    return {lang: found[lang] / max(np.linalg.norm(found[lang]), 1e-9) for lang in sorted(found)}


def with_language(documents: DataFrame, languages: dict[str, np.ndarray]) -> DataFrame:
    """``documents`` with ``language``: the predicted ``lang`` and ``score``, the cosine between 0 and 1.

    Whole texts count, and nothing but the text.  A null text, one without letters, or any text when no
    language is known, is ``und`` with score 0.  Of equally close languages the first by name is taken.
    """
    names, matrix = list(languages), np.array(list(languages.values()), np.float32).reshape(len(languages), DIMENSIONS)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts.to_pylist():
            vector = text_vector(text) if names else None
            near = matrix @ vector if vector is not None else None
            langs.append(UNKNOWN if near is None else names[int(near.argmax())])
            scores.append(0.0 if near is None else float(np.clip(near.max(), 0, 1)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return documents.withColumn("language", predict(F.col("text").cast("string")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out third."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    bucket = F.crc32(F.col("doc_id").cast("string")) % 3
    languages = learn_languages(documents.where(bucket != 1))
    return with_language(documents.select("doc_id", "text"), languages).select(
        "doc_id", F.coalesce(bucket == 1, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
    )
