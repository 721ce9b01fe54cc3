"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of its codebook.

All arithmetic is on integers, so codes and errors do not depend on how the rows are spread.  The nearest
entry is found by Orchard's search: every entry keeps the others sorted by their distance from it, a
search walks the list of the best entry so far, jumps to the list of any better one, and ends where the
list's entries are more than twice as far from the best entry as the vector is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component x is taken as floor(SCALE * x).
SCALE = 4096
#: From here on squared distances may not fit 64 bits, so vectors with such components are left out.
LARGEST = float(1 << 15)


class Codebook:
    """The entries of one part, each with the others in order of distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        gaps = ((entries[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)
        order = np.argsort(gaps, axis=1, kind="stable")
        # A last place that no search passes ends every list.
        ends = np.full((len(entries), 1), np.iinfo(np.int64).max)
        self.neighbours = np.hstack([order, np.zeros_like(ends)])
        self.gaps = np.hstack([np.take_along_axis(gaps, order, axis=1), ends])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the lowest of equally near ones, and its squared distance."""
        best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        distance = ((points - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(points), len(self.entries)), bool)
        visited[:, 0] = True
        searching = np.arange(len(points))
        while len(searching):
            # Distances are squared, so twice the distance is four times the square.
            searching = searching[self.gaps[best[searching], place[searching]] <= 4 * distance[searching]]
            met = self.neighbours[best[searching], place[searching]]
            place[searching] += 1
            new = ~visited[searching, met]
            at, met = searching[new], met[new]
            visited[at, met] = True
            found = ((points[at] - self.entries[met]) ** 2).sum(axis=1)
            better = (found < distance[at]) | ((found == distance[at]) & (met < best[at]))
            at = at[better]
            best[at], distance[at], place[at] = met[better], found[better], 0
        return best, distance


class Codebooks:
    """One codebook for each part of the vectors."""

    def __init__(self, books: list[np.ndarray]):
        self.books = [Codebook(b) for b in books]
        self.bounds = np.cumsum([0] + [b.shape[1] for b in books])

    @property
    def width(self) -> int:
        return int(self.bounds[-1])

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [vectors[:, a:b] for a, b in zip(self.bounds, self.bounds[1:])]

    def sha256(self) -> str:
        """Digest of all components by part, entry and position."""
        return hashlib.sha256(",".join(str(x) for b in self.books for x in b.entries.ravel().tolist()).encode()).hexdigest()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, parts) of the rows whose embedding has only finite components, taken as integers."""
    fits = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & fits).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("parts")
    )


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _sums(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    """For every entry, the number of parts nearest to it and the sums of their components, over a partition's rows."""
    counts = [np.zeros(len(b.entries), np.int64) for b in books.books]
    totals = [np.zeros_like(b.entries) for b in books.books]
    for batch in batches:
        for i, part in enumerate(books.split(_matrix(batch["parts"], books.width))):
            nearest, _ = books.books[i].nearest(part)
            counts[i] += np.bincount(nearest, minlength=len(counts[i]))
            np.add.at(totals[i], nearest, part)
    rows = [(i, e, p, int(counts[i][e]), int(t)) for i, total in enumerate(totals) for (e, p), t in np.ndenumerate(total) if counts[i][e]]
    names = ["part", "entry", "place", "members", "total"]
    yield pa.RecordBatch.from_pydict({name: pa.array([r[j] for r in rows], pa.int64()) for j, name in enumerate(names)})


def fit_codebooks(usable: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for ``usable`` vectors, from their first rows by vec_id and improved over all rows in ``rounds`` passes.

    In each pass the parts go to their nearest entries, and each entry becomes the rounded-down mean of its parts; an
    entry without parts stays.  A pass brings back one row for each component of the codebooks, whatever the number
    of vectors.  Without any vector there are no codebooks.
    """
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "parts").limit(entries).collect()
    if not first:
        return None
    width = len(first[0].parts)
    start = np.array([r.parts for r in first if len(r.parts) == width], np.int64)
    books = Codebooks(np.array_split(start, parts, axis=1))
    same = usable.where(F.size("parts") == width).select("parts")
    for _ in range(rounds):
        summed = same.mapInArrow(lambda batches, now=books: _sums(batches, now), "part long, entry long, place long, members long, total long")
        improved = [b.entries.copy() for b in books.books]
        for row in summed.groupBy("part", "entry", "place").agg(F.sum("members").alias("members"), F.sum("total").alias("total")).collect():
            improved[row.part][row.entry, row.place] = row.total // row.members
        books = Codebooks(improved)
    return books


def _codes(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [b.nearest(part) for b, part in zip(books.books, books.split(_matrix(batch["parts"], books.width)))]
        codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
        error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], batch["label"], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error, pa.int64())],
            ["vec_id", "label", "code", "error"],
        )


def encoded_vectors(usable: DataFrame, books: Codebooks | None) -> DataFrame:
    """(vec_id, label, code, error) of every usable vector: two hex digits for each part, and the squared distance from what they stand for."""
    kept = usable.where(F.size("parts") == (books.width if books else 0))
    label = usable.schema["label"].dataType.simpleString()
    return kept.mapInArrow(lambda batches: _codes(batches, books), f"vec_id {usable.schema['vec_id'].dataType.simpleString()}, label {label}, code string, error long")


def compressed_vectors(vectors: DataFrame) -> DataFrame:
    """Codes for all ``vectors`` (vec_id, embedding, label), with the error of each and of all vectors with its label.

    Rows are left out if their embedding is null or empty, holds a null, non-finite or huge component, or has another
    length than that of the lowest vec_id.  Repeated rows are kept and count each; a vec_id may be null.  Rows
    without a label share one label.  Further columns are ignored, and an empty table gives an empty result.
    """
    usable = usable_vectors(vectors)
    books = fit_codebooks(usable)
    codes = stored(encoded_vectors(usable, books), "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).cast("string").alias("codebooks_sha256")
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and its error."""
    return compressed_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
