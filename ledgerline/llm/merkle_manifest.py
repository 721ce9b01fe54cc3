"""A dataset manifest: one root digest for all documents, with a proof for each that it belongs to them.

The documents of a source are the leaves of a tree, in the order of their ids, and the roots of all sources
are the leaves of the tree above.  Every three consecutive nodes of a level have one parent; the last run may be shorter.
Aligned segments of a tree are built apart.  Each is a log to which nodes are appended as they are
complete, so a node's place in it follows from the sizes of the subtrees before it, and a proof reads
its siblings from there without a search.  The roots of the segments are leaves of the next tier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.llm.storage import stored
from ledgerline.session import checkpoint_root

RUN = 3
#: Levels of a tree that one segment holds.
SEGMENT_LEVELS = 6
SEGMENT = RUN**SEGMENT_LEVELS
#: One element for each level: the digests left and right of the node on the way to the root.
STEPS = "array<struct<left: string, right: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value with its length in front, so that no two rows read the same."""
    field = lambda v: F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
    return F.sha2(F.concat(*[field(v.cast("string")) for v in values]), 256)


def folded(steps: Column, leaf: Column) -> Column:
    """The root that a leaf's digest leads to."""
    return F.reduce(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their tree, from 0, and its ``size``, however many tasks a tree takes."""
    checkpoint_root(leaves.sparkSession)
    # Partitions and their order stay as they are once written.
    rows = leaves.orderBy("tree", *order).checkpoint().withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _levels(size: int) -> int:
    """Levels above the leaves of a segment in a tree of ``size`` leaves."""
    levels = 0
    while RUN**levels < min(size, SEGMENT):
        levels += 1
    return levels


def completed(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a segment in the order in which they are complete."""
    log, waiting = [], [[] for _ in range(levels)]
    for count, node in enumerate(leaves, 1):
        log.append(node)
        for level, run in enumerate(waiting, 1):
            run.append(node)
            if count % RUN**level and count < len(leaves):
                break
            node = hashlib.sha256("".join(run).encode()).hexdigest()
            log.append(node)
            run.clear()
    return log


def places(level: int, leaves: int, levels: int) -> np.ndarray:
    """Where the nodes of ``level`` stand in the log of a segment with ``leaves`` leaves."""
    width = RUN**level
    last = np.minimum(np.arange(width, leaves + width, width), leaves) - 1
    return last + sum(last // RUN**above for above in range(1, levels + 1)) + level


@F.arrow_udf(ArrayType(StringType()))
def _nodes(leaves: pa.Array, size: pa.Array) -> pa.Array:
    return pa.array([completed(own.as_py(), _levels(n.as_py())) for own, n in zip(leaves, size)], pa.list_(pa.string()))


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """Stored logs, a row for each segment; the first holds the leaves, the last the root of every tree."""
    tiers = []
    while True:
        segments = leaves.groupBy("tree", "size", F.expr(f"place div {SEGMENT}").alias("segment")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest", "entry"))).alias("leaves")
        )
        log = stored(segments.withColumn("nodes", _nodes("leaves.digest", "size")), "manifest_log")
        tiers.append(log)
        if log.where(F.col("size") > SEGMENT).isEmpty():
            return tiers
        leaves = log.select(
            "tree", F.ceil(F.col("size") / SEGMENT).alias("size"), F.col("segment").alias("place"),
            F.element_at("nodes", -1).alias("digest"), F.lit(None).cast("string").alias("entry"),
        )


def _proved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch[name][at] for name in batch.schema.names}
            leaves, nodes, above = row["leaves"].values, row["nodes"].as_py(), row["above"].as_py()
            count, levels = len(leaves), _levels(row["size"].as_py())
            left, right, taken = [s["left"] for s in above], [s["right"] for s in above], []
            for level in range(levels):
                taken.append(len(left) + np.arange(count) // RUN**level)
                own = [nodes[i] for i in places(level, count, levels)]
                for i in range(len(own)):
                    start = i - i % RUN
                    left.append("".join(own[start:i]))
                    right.append("".join(own[i + 1 : start + RUN]))
            taken += [np.full(count, i) for i in range(len(above))]
            picks = pa.array(np.stack(taken, axis=1).ravel() if taken else np.zeros(0, np.int64))
            steps = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(picks) for side in (left, right)], ["left", "right"])
            ends = pa.array(np.arange(count + 1) * len(taken), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(row["tree"], count), *leaves.flatten(), pa.ListArray.from_arrays(ends, steps)], ["tree", "place", "digest", "entry", "steps"]
            )


def _proofs(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(tree, place, digest, entry, steps) of every leaf; ``roots`` (tree, above) tells the way on from each tree's root."""
    above = roots.withColumn("segment", F.lit(0).cast("long"))
    for log in reversed(tiers):
        entry = log.schema["leaves"].dataType.elementType["entry"].dataType.simpleString()
        found = log.join(above, ["tree", "segment"]).select("tree", "size", "leaves", "nodes", "above")
        proofs = found.mapInArrow(_proved, f"tree string, place long, digest string, entry {entry}, steps {STEPS}")
        above = proofs.select("tree", F.col("place").alias("segment"), F.col("steps").alias("above"))
    return proofs


def manifest(leaves: DataFrame) -> DataFrame:
    """Roots and proofs for ``leaves`` (source, doc_id, digest, entry): all of it, with ``subroot``, ``root`` and ``steps``.

    ``subroot`` is the root of the leaf's source, ``root`` that of all; ``folded(steps, digest)`` equals it.  Leaves
    with one doc_id follow each other by digest, those without an id come first, as do leaves without a source.
    """
    # Sources in the order of their bytes, none before all others.
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "digest", F.struct("doc_id", "entry").alias("entry"))
    tiers = _tiers(_placed(named, "entry.doc_id", "digest"))
    subroots = stored(tiers[-1].select(F.col("tree").alias("entry"), F.element_at("nodes", -1).alias("digest")), "manifest_subroots")
    top = _tiers(_placed(subroots.withColumn("tree", F.lit("")), "entry"))
    upper = _proofs(top, top[-1].select("tree", F.array().cast(STEPS).alias("above"))).select(
        F.col("entry").alias("tree"), F.col("steps").alias("above"), F.col("digest").alias("subroot"), folded(F.col("steps"), F.col("digest")).alias("root")
    )
    sources = stored(upper, "manifest_sources")
    proofs = _proofs(tiers, sources.select("tree", "above")).join(sources.drop("above"), "tree")
    source = F.when(F.col("tree") != "", F.expr("substring(tree, 2)"))
    return proofs.select(source.alias("source"), "entry.*", "digest", "subroot", "root", "steps")


def verified_documents(documents: DataFrame) -> DataFrame:
    """Whether every document's ``received_text`` is still the one that the manifest of ``documents`` was made from.

    ``documents`` (doc_id, source, lang, n_chars, text, received_text) may hold nulls in any column; null and empty texts differ.
    Repeated rows are leaves of their own.  Returns doc_id, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings
    on the way up), ``folded_root`` (where the received text leads) and ``verified``.  Other columns are
    ignored; an empty table gives an empty result.
    """
    digest = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = documents.select("source", "doc_id", digest("text").alias("digest"), digest("received_text").alias("entry"))
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    found = manifest(leaves).withColumn("folded_root", folded(F.col("steps"), F.col("entry")))
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
