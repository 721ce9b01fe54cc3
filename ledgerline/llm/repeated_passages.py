"""Paragraphs and passages that stand in several places, in one document or in many.

Paragraphs (lines) are compared by MinHash bands and confirmed by the Jaccard similarity of their whole
shingle sets.  A passage can also be copied into the middle of another paragraph: for these, stretches
of equal length start wherever the words themselves say so, and equal stretches meet by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.hashing import mix, text_word_hashes
from ledgerline.llm.jaccard_join import linked_texts
from ledgerline.llm.storage import stored

#: Words of a paragraph that is compared, and of a stretch.
PARAGRAPH_WORDS, STRETCH_WORDS = 20, 20
#: Two paragraphs of similarity 0.75 meet in none of the bands with a probability of 1 in 100,000.
BANDS, ROWS = 14, 2
#: A stretch starts at a word whose hash is the least among so many words on both sides.
REACH = 3


def stretch_starts(words: np.ndarray) -> np.ndarray:
    """Places whose pair of words has the least hash around; equal text has equal places, but for its edges."""
    if len(words) < STRETCH_WORDS:
        return np.zeros(0, np.int64)
    pairs = mix(words[:-1] ^ mix(words[1:], 2), 5)
    least = pairs.copy()
    for away in range(1, REACH + 1):
        np.minimum(least[away:], pairs[:-away], out=least[away:])
        np.minimum(least[:-away], pairs[away:], out=least[:-away])
    starts = np.flatnonzero(least == pairs)
    return starts[starts <= len(words) - STRETCH_WORDS]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, firsts, keys = [], [], []
        for row, words in enumerate(text_word_hashes(batch["text"].to_pylist())):
            starts = stretch_starts(words)
            if len(starts):
                runs = np.zeros(len(starts), np.uint64)
                for i in range(STRETCH_WORDS):
                    runs = mix(runs ^ words[starts + i], STRETCH_WORDS)
                rows.append(np.full(len(starts), row))
                firsts.append(starts)
                keys.append(runs.view(np.int64))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(join(rows))), pa.array(join(firsts).astype(np.int32)), pa.array(join(keys))],
            ["doc_id", "first_word", "key"],
        )


def _shared(rows: DataFrame, key: str, place: str) -> DataFrame:
    """The keys that stand in more than one place, with the first place: the smallest doc_id and where in its text."""
    at = F.struct("doc_id", place)
    return (
        rows.where("doc_id is not null").groupBy(key).agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first != last")
        .select(key, F.col("first.doc_id").alias("first_doc"), F.col(f"first.{place}").alias("first_place"))
    )


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """(doc_id, first_word, words, first_doc, first_place) for stretches of 20 words that stand in several places of documents (doc_id, text).

    ``first_doc`` is the smallest doc_id with the stretch, ``first_place`` its first word there.  Where a text repeats
    a few words over and over, equal stretches overlap; the words of the first one are those to keep.  A passage of 50 words that is repeated word for word
    holds such a stretch but for rare chance, wherever it stands; ASCII capitals count as small letters.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.mapInArrow(_stretches, "doc_id long, first_word int, key long")
    rows = stored(rows, "stretches")
    return rows.join(_shared(rows, "key", "first_word"), "key").select(
        "doc_id", "first_word", F.lit(STRETCH_WORDS).alias("words"), "first_doc", "first_place"
    )


def repeated_paragraphs(documents: DataFrame) -> DataFrame:
    """(doc_id, line, words, first_doc, first_place) for lines of 20 words or more with near copies elsewhere in documents (doc_id, text).

    Lines are linked at a Jaccard similarity of 0.75 of their five-word shingles, directly or through
    others; ``first_doc`` is the smallest doc_id of the group and ``first_place`` its first line there.
    """
    lines = documents.select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n")).alias("line", "text"))
    # So many words have at least so many characters; counting the words is left to the hashing.
    lines = lines.where(F.length("text") >= 2 * PARAGRAPH_WORDS - 1)
    linked = linked_texts(lines, bands=BANDS, rows=ROWS, short=True, least_words=PARAGRAPH_WORDS)
    placed = stored(linked.where("group is not null"), "paragraph_groups")
    return placed.join(_shared(placed, "group", "line"), "group").select(
        "doc_id", "line", F.col("n_words").cast("int").alias("words"), "first_doc", "first_place"
    )


def repeated_text(documents: DataFrame) -> DataFrame:
    """One row for every document with repeated text: its repeated ``paragraphs`` and ``stretches``.

    Both are arrays in text order that name the first place of each copy, which may be in the same document;
    removing all but that one leaves every text once.  Null and short texts repeat nothing, rows without a doc_id are left out,
    and rows that repeat a doc_id count as one document.
    """
    found = repeated_paragraphs(documents).select("doc_id", F.struct("line", "words", "first_doc", "first_place").alias("paragraph"), F.lit(None).alias("stretch"))
    more = repeated_stretches(documents).select("doc_id", F.lit(None).alias("paragraph"), F.struct("first_word", "words", "first_doc", "first_place").alias("stretch"))
    return (
        found.unionByName(more).where("doc_id is not null").groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("paragraph")).alias("paragraphs"), F.array_sort(F.collect_set("stretch")).alias("stretches"))
    )


def documents_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with paragraphs or passages that also stand elsewhere, in itself or in others."""
    return repeated_text(spark.read.parquet(f"{data_dir}/documents.parquet"))
