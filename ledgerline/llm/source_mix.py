"""A training order that mixes sources to target weights with a low-discrepancy schedule.

Every source's documents are laid end to end in a shuffled order and cut into blocks of equal word
counts.  Slot i of the schedule lies at the i-th van der Corput point of the unit interval; the source
whose share of the cumulative weights covers that point fills the slot with its next block.  All
stretches of the schedule, short or long, thus hold the sources in nearly their target shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import words_of
from ledgerline.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
#: Times a source may be repeated at most.
MOST_EPOCHS = 3
BLOCK_WORDS = 256
#: Parts a source's shuffled order is cut into, so that no task orders a whole source.
SHUFFLE_PARTS = 1 << 14
#: Slots ranked together.
SLOT_RUN = 1 << 16
#: Cells of the unit interval that carry slots to the sources covering them.
CELLS = 1 << 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share the total size by
    them.  No target exceeds ``most`` times its source's size; what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight"),
        F.sum("source_size").over(everything).alias("total"),
    ).withColumn("limit", F.col("source_size") * float(most))
    # Sources reach their limits in the order of limit / weight; the rest then share what is left.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    level = weighted.withColumn("rest", rest).withColumn("free", F.col("rest") * F.col("weight") < F.col("limit"))
    share = F.max(F.when(F.col("free"), F.col("rest"))).over(everything)
    return level.select(
        "source", "source_size", F.least("limit", F.coalesce(share * F.col("weight"), F.col("limit"))).alias("target")
    )


def _shuffled_lines(sizes: DataFrame, seed: int) -> DataFrame:
    """Every row with its ``start`` on its source's line of words; ``part`` and ``turn`` name the row within the source."""
    rows = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key")).withColumn(
        "part", F.pmod("draw", F.lit(SHUFFLE_PARTS))
    )
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source", "part").orderBy("draw", "doc_id", "text_key")
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("turn", F.row_number().over(inside))
        .withColumn("within", F.sum("size").over(upto) - F.col("size"))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
        .select("doc_id", "text_key", "source", "size", "part", "turn", (F.col("within") + F.col("offset")).alias("start"))
    )


def _slots(spark: SparkSession, targets: DataFrame, count: int) -> DataFrame:
    """(source, block, slot): the slots each source fills, in order."""
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    ends = targets.select("source", "target", F.sum("target").over(upto).alias("end"), F.sum("target").over(Window.partitionBy()).alias("all"))
    spans = ends.where("target > 0").select(
        "source", ((F.col("end") - F.col("target")) / F.col("all")).alias("low"), (F.col("end") / F.col("all")).alias("high")
    )
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    spans = spans.withColumn("cell", F.explode(cells))
    bits = F.bin("id")
    point = F.conv(F.reverse(bits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(bits))
    placed = (
        spark.range(count).select(F.col("id").alias("slot"), point.alias("x"))
        .withColumn("cell", F.floor(F.col("x") * CELLS))
        .join(spans, "cell")
        .where("x >= low and x < high")
        .select("source", "slot", F.floor(F.col("slot") / SLOT_RUN).alias("run"))
    )
    runs = placed.groupBy("source", "run").agg(F.count("*").alias("filled"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(F.col("source").alias("s"), F.col("run").alias("r"), F.coalesce(F.sum("filled").over(earlier), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("source", "run").orderBy("slot")) - 1
    return placed.withColumn("rank", rank).join(
        offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r"))
    ).select("source", (F.col("rank") + F.col("offset")).alias("block"), "slot")


def mix_schedule(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> DataFrame:
    """The mix as stretches of documents: one row per document, epoch and block, in the order of ``slot``.

    Columns: slot, epoch, first_word and words (what the block takes of the document), doc_id, text_key
    (a hash of the text), source, size, source_size, target, part and turn (which name the row).  Only words in a block that
    a slot draws are taken; a document the mix does not take has rows without slot and words.  The mix holds as many words as ``documents`` (doc_id, text,
    source); sources are weighed as in ``source_targets``.  Null texts have size 0, a null source is a
    source of its own, and repeated rows are documents of their own.  A source too small for a slot
    follows at the end.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sizes = documents.select(
        "doc_id", "source", F.xxhash64("text").alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("size")
    ).checkpoint()
    targets = source_targets(sizes, weights, most).checkpoint()
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slots = _slots(spark, targets, -(-total // block_words)).checkpoint()
    # A source too small for a slot gets one after all others.
    unheard = targets.where("target > 0").join(slots, targets["source"].eqNullSafe(slots["source"]), "left_anti")
    slots = slots.unionByName(unheard.select("source", F.lit(0).alias("block"), F.lit(-(-total // block_words)).alias("slot")))
    filled = slots.groupBy(F.col("source").alias("s")).agg(F.count("*").alias("filled"))
    goal = F.round("target").cast("long")
    plan = targets.join(filled, F.col("source").eqNullSafe(F.col("s")), "left").select(
        F.col("source").alias("s"), "source_size", "target", goal.alias("goal"),
        F.greatest(F.lit(1), F.ceil(goal / F.coalesce("filled", F.lit(1)))).alias("width"),
    )
    # Written, so that Spark knows its size and need not deal out all documents by their source.
    plan = stored(plan, "mix_plan")
    begin = F.col("epoch") * F.col("source_size") + F.col("start")
    epochs = F.filter(F.sequence(F.lit(0), F.lit(most - 1)), lambda e: (F.col("size") > 0) & (e * F.col("source_size") + F.col("start") < F.col("goal")))
    stretches = (
        _shuffled_lines(sizes, seed)
        .join(plan, F.col("source").eqNullSafe(F.col("s")))
        .drop("s")
        .withColumn("epoch", F.explode_outer(epochs))
        .withColumn("begin", begin)
        .withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("goal")))
        .withColumn("block", F.explode_outer(F.sequence(F.expr("begin div width"), F.expr("(end - 1) div width"))))
        .withColumn("from", F.greatest("begin", F.col("block") * F.col("width")))
        .withColumn("words", F.least("end", (F.col("block") + 1) * F.col("width")) - F.col("from"))
    )
    order = slots.select(F.col("source").alias("s"), F.col("block").alias("b"), "slot")
    return stretches.join(order, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")), "left").select(
        "slot", "epoch", (F.col("from") - F.col("begin")).alias("first_word"), F.when(F.col("slot").isNotNull(), F.col("words")).alias("words"),
        "doc_id", "text_key", "source", "size", "source_size", "target", "part", "turn",
    )


def document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    schedule = mix_schedule(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return (
        schedule.groupBy("doc_id", "source", "part", "turn", "size", "source_size", "target")
        .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"), F.min("slot").alias("first_slot"))
        .select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents that the mix takes, with ``first_slot`` (where each first appears) and ``words_taken``."""
    taken = (
        mix_schedule(documents).where("words > 0")
        .groupBy(F.col("doc_id").alias("id"), "text_key", "part", "turn")
        .agg(F.sum("words").alias("words_taken"), F.min("slot").alias("first_slot"))
        .groupBy("id", "text_key")
        .agg(F.min("first_slot").alias("first_slot"), F.max("words_taken").alias("words_taken"))
    )
    same = documents["doc_id"].eqNullSafe(taken["id"]) & (F.xxhash64(documents["text"]) == taken["text_key"])
    kept = documents.drop("first_slot", "words_taken")
    return kept.join(taken, same).drop(taken["id"], taken["text_key"])
