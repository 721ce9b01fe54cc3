"""Groups of documents linked by the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one point of the metric space.  Points that share a band of
MinHash values meet at that band's pivot, the point that collides most often; one exact distance to
the pivot settles a whole region of near copies.  Only points that remain apart from their pivot's
group are compared with the others of their region.  Every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ledgerline.llm.bit_table import BitTable, table_bits
from ledgerline.llm.components import connected_components
from ledgerline.llm.hashing import text_shingles
from ledgerline.llm.minhash import MinHasher, first_places
from ledgerline.llm.storage import stored
from ledgerline.session import checkpoint_root

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= LINK_PERCENT * union.
LINK_PERCENT = 75
#: At similarity 0.75 a pair shares none of the keys with a probability of 4e-12.
BANDS, ROWS = 48, 3
#: Of the sketch's 192 digits, those that may differ: a pair of similarity 0.75 has more in 3e-12 of all cases.
SKETCH_WORDS, SKETCH_DIFFERENCE = 12, 88
#: Longs of the outline that takes the sketch's place where texts are short.
OUTLINE_WORDS = 6
#: Longs that mark how a point differs from its pivot.
MARK_WORDS = 4
#: Pairs of a region that are compared together; larger regions are cut into squares that any task can take.
SQUARE_PAIRS = 250_000
#: Texts whose shingles are held at once.
BATCH_ROWS = 500


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One long for each set, none of them empty: equal sets have equal ids, others differ but for a 64-bit collision."""
    if not sets:
        return np.zeros(0, np.int64)
    flat, starts = np.concatenate(sets), first_places(sets)
    folded = np.bitwise_xor.reduceat(flat * np.uint64(0xD6E8FEB86659FD93), starts) ^ np.array([len(x) for x in sets], np.uint64)
    return (np.add.reduceat(flat, starts) ^ folded).view(np.int64)


def _outlines(sets: list[np.ndarray]) -> np.ndarray:
    """Bits that stand for the values of each set; different values may share a bit."""
    bits = np.zeros((len(sets), 64 * OUTLINE_WORDS), np.uint8)
    if sets:
        places = (np.concatenate(sets) >> np.uint64(32)) % np.uint64(64 * OUTLINE_WORDS)
        bits[np.repeat(np.arange(len(sets)), [len(x) for x in sets]), places] = 1
    return np.packbits(bits, axis=1).view(np.int64)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bound a worker's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _read(batch: pa.RecordBatch, width: int, least_words: int = 1) -> tuple[list[int], list[np.ndarray]]:
    """The number of words and the shingle set of each text."""
    found = list(text_shingles(batch["text"].to_pylist(), width, least_words))
    return [words for words, _ in found], [own for _, own in found]


def _profiles(batches: Iterator[pa.RecordBatch], width: int, bands: int, rows: int, short: bool, least_words: int) -> Iterator[pa.RecordBatch]:
    hasher = MinHasher(bands, rows, 0 if short else SKETCH_WORDS)
    for batch in _small(batches):
        words, own = _read(batch, width, least_words)
        sizes = np.array([len(x) for x in own], np.int64)
        filled = [x for x in own if len(x)]
        low = hasher.minima(filled)
        # Texts without words take nulls.
        place = pa.array(np.where(sizes > 0, np.cumsum(sizes > 0) - 1, 0), mask=sizes == 0)
        longs = pa.list_(pa.int64())
        sketches = pa.array(list(_outlines(filled) if short else hasher.sketch(low)), longs)
        points, keys = pa.array(_set_ids(filled)), pa.array(list(hasher.keys(low)), longs)
        carried = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in carried), points.take(place), pa.array(words, pa.int64()), pa.array(sizes), sketches.take(place), keys.take(place)],
            [*carried, "point", "n_words", "n_shingles", "sketch", "bands"],
        )


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        own = [x for x in _read(batch, width)[1] if len(x)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(_set_ids(own)), pa.array([x.view(np.int64) for x in own], pa.list_(pa.int64()))], ["point", "shingles"]
        )


def _marks(values: F.Column) -> F.Column:
    """Longs with one bit set for every value; different values may share a bit."""
    one, place = F.lit(1).cast("long"), lambda v: F.pmod(F.shiftright(v, 2), F.lit(64)).cast("int")

    def marked(word: int) -> F.Column:
        own = F.filter(values, lambda v: F.pmod(v, F.lit(MARK_WORDS)) == word)
        return F.reduce(own, F.lit(0).cast("long"), lambda marks, v: marks.bitwiseOR(F.call_function("shiftleft", one, place(v))))

    return F.array(*map(marked, range(MARK_WORDS)))


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with the sizes of both whole sets and of what they share, and what tells them apart."""
    first = sets.select(F.col("point").alias("a"), F.col("shingles").alias("x"))
    second = sets.select(F.col("point").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(first, "a").join(second, "b").select(
        *pairs.columns, F.size(F.array_intersect("x", "y")).alias("shared"), F.size("x").alias("size_a"), F.size("y").alias("size_b"),
        _marks(F.array_except("x", "y")).alias("own"), _marks(F.array_except("y", "x")).alias("lacking"),
    )


def _linked(shared: F.Column, size_a: F.Column, size_b: F.Column) -> F.Column:
    return shared * 100 >= (size_a + size_b - shared) * LINK_PERCENT


def _links(measured: DataFrame) -> DataFrame:
    return measured.where(_linked(F.col("shared"), F.col("size_a"), F.col("size_b"))).select("a", "b")


def _reachable(x: str, y: str) -> F.Column:
    """Whether two points can be linked, judged by how each differs from its home, its busiest close pivot.

    Points of one home share at most the home's shingles that neither lacks, and of their own ones
    those whose marks meet.  Nothing is ruled out for points of different homes or of none.
    """
    col = lambda side, name: F.col(f"{side}.{name}")
    count = lambda of: sum((F.bit_count(of(i)) for i in range(MARK_WORDS)), F.lit(0))
    gone = count(lambda i: col(x, "lacking")[i].bitwiseOR(col(y, "lacking")[i]))
    alone = lambda a, b: col(a, "size_a") - col(a, "shared") - count(
        lambda i: col(a, "own")[i].bitwiseAND(F.bitwise_not(col(b, "own")[i]))
    )
    most = col(x, "size_b") - gone + F.least(alone(x, y), alone(y, x))
    return F.coalesce((col(x, "home") != col(y, "home")) | _linked(most, col(x, "size_a"), col(y, "size_a")), F.lit(True))


def _unequal_digits(x: F.Column, y: F.Column) -> F.Column:
    """A long with one bit for every hexadecimal digit that differs."""
    marks = x.bitwiseXOR(y)
    for step in (2, 1):
        marks = marks.bitwiseOR(F.shiftrightunsigned(marks, step))
    return marks.bitwiseAND(F.lit(0x1111111111111111))


def _alike(x: str, y: str, short: bool) -> F.Column:
    """Whether sizes and sketches leave room for a link; outlines rule out no link at all."""
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    bits = lambda of, words: sum((F.bit_count(of(F.col(f"{x}.sketch")[i], F.col(f"{y}.sketch")[i])) for i in range(words)), F.lit(0))
    near = F.least(a, b) * 100 >= F.greatest(a, b) * LINK_PERCENT
    if short:
        alone_a = bits(lambda p, q: p.bitwiseAND(F.bitwise_not(q)), OUTLINE_WORDS)
        alone_b = bits(lambda p, q: q.bitwiseAND(F.bitwise_not(p)), OUTLINE_WORDS)
        return near & _linked(F.least(a - alone_a, b - alone_b), a, b)
    return near & (bits(_unequal_digits, SKETCH_WORDS) <= SKETCH_DIFFERENCE)


def jaccard_components(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text, ...).

    A document is the set of its distinct runs of five words, ASCII capitals taken as small
    letters; a shorter text is one run.  Documents are linked when the Jaccard similarity of their
    sets is at least 0.75, and ``component_id`` is the smallest doc_id that links lead to.  Null,
    empty and blank texts have no shingles and stand alone.  Repeated rows are kept, each with its
    group; a null doc_id never names a group that has another id.  Other columns are ignored.
    """
    placed = linked_texts(documents.select(F.col("doc_id").cast("long"), "text"))
    named = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return placed.join(named, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def linked_texts(
    documents: DataFrame, width: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS, short: bool = False, least_words: int = 1
) -> DataFrame:
    """``documents`` (text, ...) without the text, with its ``n_words``, ``n_shingles`` and the ``group`` that links lead to.

    Groups are longs without a meaning of their own, null for texts of fewer than ``least_words``.  With fewer
    ``bands`` of ``rows`` values the work shrinks, and so does the chance that a pair meets,
    1 - (1 - s**rows)**bands at similarity s.  ``short`` suits texts of up to some 200 words: the bits
    of their shingles rule pairs out sooner than a sketch.  Any text gets the same result either way.
    """
    checkpoint_root(documents.sparkSession)
    carried = documents.drop("text").columns
    texts = documents.withColumn("text_id", F.xxhash64("text"))
    longs = ArrayType(LongType())
    schema = StructType(texts.drop("text").schema.fields).add("point", LongType())
    schema = schema.add("n_words", LongType()).add("n_shingles", LongType())
    schema = schema.add("sketch", longs).add("bands", longs)
    profiles = texts.mapInArrow(lambda batches: _profiles(batches, width, bands, rows, short, least_words), schema).checkpoint()
    points = (
        profiles.where("point is not null")
        .groupBy("point", "n_shingles")
        .agg(F.min("text_id").alias("text_id"), F.min("sketch").alias("sketch"), F.min("bands").alias("bands"))
    )
    keyed = points.select("point", F.explode("bands").alias("key"))
    crowded = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    regions = keyed.join(crowded, "key").checkpoint()

    described = points.select("point", "n_shingles", "sketch", "text_id").join(
        regions.groupBy("point").agg(F.sum("members").alias("meetings")), "point"
    ).checkpoint()
    members = regions.select("key", "point").join(described.select("point", "meetings"), "point")
    pivots = members.groupBy("key").agg(F.max(F.struct("meetings", "point")).alias("pivot"))
    spokes = (
        regions.join(pivots, "key").where("point != pivot.point")
        .select(F.col("point").alias("a"), F.col("pivot.point").alias("b"), "pivot.meetings")
        .distinct()
        .checkpoint()
    )
    sketches = described.select("point", "n_shingles", "sketch")
    close = (
        spokes.join(sketches.alias("p"), F.col("a") == F.col("p.point"))
        .join(sketches.alias("q"), F.col("b") == F.col("q.point"))
        .where(_alike("p", "q", short))
        .select("a", "b", "meetings")
        .checkpoint()
    )
    sets = _point_sets(texts, described, close, width)
    measured = _measured(close, sets).checkpoint()
    measured = measured.unionByName(_measured(_second_meetings(measured), sets)).checkpoint()
    found = connected_components(_links(measured))

    apart = _apart(spokes, sketches, measured, found, short).checkpoint()
    unread = _point_sets(texts, described, apart, width, sets)
    # The groups found so far stand for their links.
    joined = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    groups = connected_components(joined.unionByName(_links(_measured(apart, sets.unionByName(unread)))))

    return (
        profiles.select(*carried, "n_words", "n_shingles", "point")
        .join(groups, F.col("point") == F.col("node"), "left")
        .select(*carried, "n_words", "n_shingles", F.coalesce("component", "point").alias("group"))
    )


def _busiest(measured: DataFrame, *columns: str) -> DataFrame:
    """Every point's home: of the close pivots it has met, the one that meets most points."""
    best = F.max(F.struct("meetings", F.col("b").alias("home"), *columns))
    return measured.groupBy("a").agg(best.alias("to")).select("a", "to.*")


def _second_meetings(measured: DataFrame) -> DataFrame:
    """Pairs of points with their pivots' homes, so that nearly all points of a large group meet its centre."""
    homes = _busiest(measured).select(F.col("a").alias("b"), "home", F.col("meetings").alias("more"))
    further = measured.select("a", "b", "meetings").join(homes, "b").where("more > meetings and a != home")
    further = further.select("a", F.col("home").alias("b"), F.col("more").alias("meetings")).distinct()
    return further.join(measured.select("a", "b"), ["a", "b"], "left_anti")


def _point_sets(texts: DataFrame, described: DataFrame, pairs: DataFrame, width: int, known: DataFrame | None = None) -> DataFrame:
    """(point, shingles) of every point in ``pairs`` that ``known`` lacks, read again from one text of each."""
    wanted = pairs.select(F.col("a").alias("point")).distinct().union(pairs.select("b").distinct()).distinct()
    if known is not None:
        wanted = wanted.join(known, "point", "left_anti")
    ids = stored(described.join(wanted, "point", "left_semi").select("text_id"), "texts_to_read")
    # The table keeps most other texts out of the join's shuffle.
    near = texts.select("text", "text_id").where(BitTable(ids, "text_id", 1 << 22).may_hold(F.col("text_id")))
    found = near.join(ids, "text_id", "left_semi").dropDuplicates(["text_id"])
    return stored(found.mapInArrow(lambda batches: _sets(batches, width), "point long, shingles array<long>"), "shingle_sets")


def _apart(spokes: DataFrame, sketches: DataFrame, measured: DataFrame, found: DataFrame, short: bool) -> DataFrame:
    """Pairs (a, b) that meet at one pivot and may be linked although their groups are still apart."""
    homes = _busiest(measured, "shared", "size_a", "size_b", "own", "lacking").drop("meetings")
    group = lambda point: found.select(F.col("node").alias(point), F.col("component").alias(f"group_{point}"))
    rows = (
        spokes.select("a", "b").join(group("a"), "a", "left")
        .join(group("b"), "b", "left")
        .join(homes, "a", "left")
        .join(sketches, F.col("a") == F.col("point"))
        .withColumn("group", F.coalesce("group_a", "a"))
        .withColumn("outside", F.col("group") != F.coalesce("group_b", "b"))
        .drop("a", "group_a", "group_b")
        .checkpoint()
    )
    first, second = _squares(rows)
    # Every point has met its pivot already, so only points outside the pivot's group can add links.
    once = ~F.col("q.outside") | (F.col("p.point") < F.col("q.point"))
    together = (F.col("p.b") == F.col("q.b")) & (F.col("p.across") == F.col("q.across")) & (F.col("p.down") == F.col("q.down"))
    return (
        first.alias("p")
        .join(second.alias("q"), together & (F.col("p.group") != F.col("q.group")) & once & _alike("p", "q", short) & _reachable("p", "q"))
        .select(F.col("p.point").alias("a"), F.col("q.point").alias("b"))
        .distinct()
    )


def _squares(rows: DataFrame, most: int = SQUARE_PAIRS) -> tuple[DataFrame, DataFrame]:
    """The ``outside`` rows and all rows of each region ``b``, so that every pair of them meets in one square (b, across, down) of about ``most`` pairs."""
    side = F.ceil(F.sqrt(F.count("*") * F.count_if("outside") / most)).cast("int")
    large = stored(rows.groupBy("b").agg(side.alias("side")).where("side > 1"), "large_regions")
    sided = rows.join(large, "b", "left").withColumn("side", F.coalesce("side", F.lit(1)))
    own, every = F.pmod(F.xxhash64("point"), F.col("side")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("side") - 1))
    return (
        sided.where("outside").withColumn("across", own).withColumn("down", every).drop("side"),
        sided.withColumn("down", own).withColumn("across", every).drop("side"),
    )


def one_per_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of every group of near copies, the one with the smallest doc_id, in all columns.

    A document is a doc_id with its text, so rows that share an id, or have none, are judged each by its own
    text; rows without an id come last.  Rows that repeat a kept document's id and text are merged.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    placed = stored(linked_texts(keyed).select(F.col("doc_id").alias("id"), "text_key", "group"), "document_groups")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    firsts = placed.where("group is not null").groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("rows"))
    others = placed.join(firsts.where("rows > 1"), "group").where(order != F.col("first"))
    copies = stored(others.select("id", "text_key").distinct(), "near_copies")
    repeats = stored(placed.groupBy("id", "text_key").count().where("count > 1"), "repeated_documents")
    same = lambda of: documents["doc_id"].eqNullSafe(of["id"]) & (F.xxhash64(documents["text"]) == of["text_key"])
    # Most texts are neither copied nor repeated; the table keeps them out of the joins' shuffle.
    listed = copies.select("id", "text_key").union(repeats.select("id", "text_key")).select(F.xxhash64("id", "text_key").alias("row"))
    row = F.xxhash64(documents["doc_id"].cast("long"), F.xxhash64(documents["text"]))
    maybe = BitTable(listed, "row", table_bits(listed.count())).may_hold(row)
    kept = documents.where(maybe).join(copies, same(copies), "left_anti")
    repeated = kept.join(repeats, same(repeats), "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.where(~maybe).unionByName(kept.join(repeats, same(repeats), "left_anti")).unionByName(repeated)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: smallest doc_id it is linked with, directly or through others."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
