"""Documents that contain passages of a benchmark, found with spaced seeds.

A seed is the hash of the words at the marked places of a fixed mask; the words between them do not
count, so a passage keeps most of its seeds when single words are replaced.  Documents and benchmark
items with an equal seed are laid on each other there and compared word by word around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bit_table import BitTable, table_bits
from ledgerline.llm.storage import stored
from ledgerline.llm.words import with_value, words_of

#: Seven words out of nine or ten.
MASKS = ("1101110110", "1011001111", "1110110101")
#: Words compared on each side of a seed.
AROUND = 8
#: Words in a row that make a passage, and the share of them that must be equal: ten words copied one after the other are enough.
PASSAGE_WORDS, LEAST_EQUAL = 14, 0.7
#: Benchmark seeds that are sent to every executor, at some 250 bytes each; with more, both sides are dealt out by seed.
BROADCAST_SEEDS = 200_000
#: Shorter items, such as a plain "Yes", stand in too many texts to drop a document for.
LEAST_ITEM_WORDS = 8


def _seeds(hashes: Column) -> Column:
    """(at, seed) for every place of an array of word hashes that a mask fits on."""

    def of(number: int, mask: str) -> Column:
        places = [i for i, mark in enumerate(mask) if mark == "1"]
        fits = F.size(hashes) - len(mask)
        starts = F.when(fits >= 0, F.sequence(F.lit(0), fits)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.lit(number), *(hashes[at + i] for i in places)).alias("seed"))
        )

    return F.concat(*(of(i, mask) for i, mask in enumerate(MASKS)))


def _runs(hashes: Column, lengths: list[int]) -> Column:
    """(at, seed) for every run of so many words of an array of word hashes."""

    def of(length: int) -> Column:
        last = F.size(hashes) - length
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(hashes, at + 1, length)).alias("seed")))

    return F.concat(*map(of, lengths))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, names: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(doc_id, item_id, equal_share) for documents (doc_id, text) that hold a passage of an item (item_id, text).

    Near a shared seed, at least 70 % of 14 words in a row of the item, or of a shorter item's words, must stand
    in the document at the same distance; ``equal_share`` is the best such share.  Ten words copied from any place
    of an item are found.  Items of fewer than 10 words are found where all of them stand in a row, however common
    they are.  Capitals count as small letters; empty and null items are in no document.  Rows that repeat a
    doc_id or an item_id share one result row; a null id is an id of its own.  Other columns are ignored.
    With other ``names``, these columns tell documents apart and stand in the result in place of doc_id.
    """
    span = max(map(len, MASKS))
    hashed = lambda words: F.transform(words, lambda w: F.xxhash64(w))
    items = benchmark.select("item_id", hashed(words_of(F.lower("text"))).alias("item")).distinct().where(F.size("item") > 0)

    def surrounded(hashes: Column, seeds: Column) -> Column:
        """The seeds, each with the hashes of the words around it."""
        near = lambda at: F.slice(hashes, F.greatest(at - AROUND, F.lit(0)) + 1, span + 2 * AROUND)
        return F.transform(seeds, lambda s: F.struct(s["at"].alias("at"), s["seed"].alias("seed"), near(s["at"]).alias("near")))

    whole = lambda hashes: F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(hashes).alias("seed")))
    seeds_of = lambda hashes: F.when(F.size(hashes) < span, whole(hashes)).otherwise(_seeds(hashes))
    short = sorted(n for n, in items.where(F.size("item") < span).select(F.size("item")).distinct().collect())
    items = items.select("item_id", F.inline(surrounded(F.col("item"), seeds_of(F.col("item")))))
    items = stored(items.withColumnsRenamed({"at": "item_at", "near": "item_near"}), "benchmark_seeds")
    count = items.count()
    table = BitTable(items, "seed", table_bits(count))
    all_seeds = lambda hashes: F.concat(_seeds(hashes), _runs(hashes, short)) if short else _seeds(hashes)
    candidates = lambda hashes: surrounded(hashes, F.filter(all_seeds(hashes), lambda s: table.may_hold(s["seed"])))

    seeds = documents.select(*names, F.inline(with_value(hashed(words_of(F.lower("text"))), candidates)))
    if count <= BROADCAST_SEEDS:
        items = F.broadcast(items)
    before = F.least(F.lit(AROUND), "at", "item_at")
    own = F.slice("near", F.least(F.lit(AROUND), "at") - before + 1, before + span + AROUND)
    other = F.slice("item_near", F.least(F.lit(AROUND), "item_at") - before + 1, before + span + AROUND)
    equal = F.zip_with(other, F.slice(own, F.lit(1), F.size(other)), lambda x, y: F.coalesce(x == y, F.lit(False)))

    def best_share(equal: Column) -> Column:
        """The greatest share of equal words in all that is compared and in any passage of it."""
        share = lambda part: F.size(F.filter(part, lambda same: same)) / F.size(part)
        starts = F.sequence(F.lit(1), F.greatest(F.size(equal) - PASSAGE_WORDS + 1, F.lit(1)))
        return F.greatest(share(equal), F.array_max(F.transform(starts, lambda at: share(F.slice(equal, at, PASSAGE_WORDS)))))

    return (
        seeds.join(items, "seed")
        .select(*names, "item_id", with_value(equal, best_share).alias("equal_share"))
        .where(F.col("equal_share") >= LEAST_EQUAL)
        .groupBy(*names, "item_id")
        .agg(F.max("equal_share").alias("equal_share"))
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame, least_words: int = LEAST_ITEM_WORDS) -> DataFrame:
    """The documents that hold no passage of the benchmark, in all their columns.

    Rows that share a doc_id, or have none, are judged each by its own text.  Items of fewer than ``least_words``
    words drop no document; ``benchmark_overlaps`` reports where they stand.
    """
    benchmark = benchmark.where(F.size(words_of(F.col("text"))) >= least_words)
    keyed = documents.select(F.col("doc_id").alias("id"), "text", F.xxhash64("text").alias("text_key"))
    leaked = stored(benchmark_overlaps(keyed, benchmark, ("id", "text_key")).select("id", "text_key").distinct(), "leaked_documents")
    same = documents["doc_id"].eqNullSafe(leaked["id"]) & (F.xxhash64(documents["text"]) == leaked["text_key"])
    return documents.join(leaked, same, "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds benchmark passages, with the items and the share of equal words."""
    overlaps = benchmark_overlaps(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return overlaps.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "equal_share"))).alias("items")
    )
