"""A uniform shuffle of documents into shards whose sizes differ by one row at most.

How many rows each partition sends to each shard is drawn first, as a matrix with given sums of rows and
columns, just as it would turn out if all rows were shuffled as one deck.  Every partition then shuffles its own rows
and deals them out by its line of the matrix, and each shard shuffles what it receives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root

SHARDS = 8
#: Rows of a shard that one task puts in order.
SEGMENT_ROWS = 1 << 17
#: Spark's row ids hold the partition above this bit and the row's place in it below.
PARTITION_BIT = 33


def hypergeometric(draw: np.random.Generator, wanted: int, others: int, taken: int) -> int:
    """How many of ``taken`` rows are among ``wanted`` ones, drawn from ``wanted + others`` rows, for numbers of any size.

    Values more than 12 standard deviations off have no place in the table that is drawn from.
    """
    total = wanted + others
    if min(wanted, others, taken, total - taken) == 0:
        return taken if others == 0 else wanted if taken == total else 0
    share = wanted / total
    centre, reach = int(taken * share), 30 + int(12 * (taken * share * (1 - share)) ** 0.5)
    k = np.arange(max(0, taken - others, centre - reach), min(wanted, taken, centre + reach) + 1, dtype=np.float64)
    growth = np.log((wanted - k[:-1]) * (taken - k[:-1])) - np.log((k[:-1] + 1) * (others - taken + k[:-1] + 1))
    log_weight = np.concatenate([[0.0], np.cumsum(growth)])
    reached = np.cumsum(np.exp(log_weight - log_weight.max()))
    return int(k[np.searchsorted(reached, draw.random() * reached[-1])])


def exchange_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """For every partition of ``rows`` rows, how many go to each shard; shards end at most one row apart."""
    draw, total = np.random.default_rng([seed, shards]), sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = np.zeros((len(rows), shards), np.int64)
    for part, left in enumerate(rows):
        free = sum(room)
        for shard in range(shards):
            free -= room[shard]
            matrix[part, shard] = sent = hypergeometric(draw, room[shard], free, left)
            room[shard] -= sent
            left -= sent
    return matrix


def _dealer(matrix: dict[int, list[int]], seed: int) -> Column:
    """A column function of the row id: the row's shard and its random key there."""

    def deal(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dealt = {}
        for ids in rows:
            ids = ids.to_numpy()
            if not len(ids):
                yield pa.StructArray.from_arrays([pa.array([], pa.int32()), pa.array([], pa.int64())], ["shard", "key"])
                continue
            part = int(ids[0] >> PARTITION_BIT)
            if part not in dealt:
                draw = np.random.default_rng([seed, part])
                hands = draw.permutation(np.repeat(np.arange(len(matrix[part]), dtype=np.int32), matrix[part]))
                dealt = {part: (hands, draw.integers(0, 1 << 62, len(hands)))}
            hands, keys = dealt[part]
            place = ids & ((1 << PARTITION_BIT) - 1)
            yield pa.StructArray.from_arrays([pa.array(hands[place]), pa.array(keys[place])], ["shard", "key"])

    return F.arrow_udf(deal, "shard int, key long")


def sharded(documents: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``documents`` with their ``shard``, from 0, and their ``slot`` in it, from 0 without gaps.

    Every order of all rows is equally likely, whatever they hold: nulls, repeated rows and equal texts are dealt like all others.
    The rows are first written to the checkpoint folder, so that a lost executor changes no row's place, and
    the same rows in the same partitions get the same places again.  Columns named ``shard`` or ``slot`` are replaced.
    The driver holds a line of counts for each partition, no rows.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.struct(*documents.columns).alias("document")).checkpoint().withColumn("row", F.monotonically_increasing_id())
    part = F.shiftright("row", PARTITION_BIT).alias("part")
    counts = dict(map(tuple, rows.groupBy(part).count().collect()))
    parts = sorted(counts)
    matrix = exchange_matrix([counts[p] for p in parts], shards, seed)
    dealer = _dealer({p: line.tolist() for p, line in zip(parts, matrix)}, seed)

    segments = -(-sum(counts.values()) // (shards * SEGMENT_ROWS)) or 1
    dealt = rows.withColumn("dealt", dealer("row")).select("document", "row", "dealt.shard", "dealt.key")
    received = dealt.withColumn("segment", F.col("key") % segments).repartition("shard", "segment")
    order = Window.partitionBy("shard", "segment").orderBy("key", "row")
    before = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = received.groupBy("shard", "segment").count().select("shard", "segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c not in ("shard", "slot")]
    return received.withColumn("place", F.row_number().over(order) - 1).join(starts, ["shard", "segment"]).select(
        *kept, "shard", (F.col("start") + F.col("place")).alias("slot")
    )


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS, seed: int = 0) -> None:
    """Write ``documents`` to ``path``, a folder for each shard, with the rows of every file in the order of their slots."""
    sharded(documents, shards, seed).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a shuffle by rows, with its size in bytes and a checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharded(documents).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
