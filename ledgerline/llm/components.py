"""Connected components of a graph of long ids, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Edges are rewired in turn: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows, until each component is a star.  The number of rounds grows with the
    logarithm of a component's diameter; each round's edges are written to the checkpoint folder.
    Loops and repeated edges do no harm; an empty table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        kept = larger.where("a != b").distinct()
        low = kept.groupBy("a").agg(F.min("b").alias("low"))
        smaller = kept.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        stars = smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        now = _fingerprint(stars)
        if now == before:
            break
        before = now
    centres = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component"))
    )
