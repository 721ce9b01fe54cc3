"""Rules that drop texts unlike ordinary writing of their language.

Counts of words, symbols and repetitions give a first verdict.  Then two histograms of a text, of its
kinds of characters and of its language's commonest words, are compared with those of all documents
of the language by Jensen-Shannon distance.  Short texts scatter too much for that, so the share of
all common words together is judged as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.words import WHITE_SPACE, with_value, words_of

REPEAT_WINDOW = 8
#: Base rules: fewest words, and the highest percentage of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Commonest words of a language that are counted.
COMMON_WORDS = 24
#: Part of its language's share of common words that a text must reach, and the sampling errors it may stay below that.
LEAST_COMMON, SAMPLING_ERRORS = 0.5, 2
#: Greatest distances of a long text, and what a text of one word may have more; that falls with the root of the length.
CHARACTER_DISTANCE, WORD_DISTANCE = (0.1, 1.3), (0.22, 1.6)
#: Words a text needs for its common words to be judged.
WORDS_TO_JUDGE = 50


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that the text holds twice or more."""
    last = F.size(words) - window

    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(window))))

    def twice(pairs: Column) -> Column:
        same = lambda k, other: F.get(pairs, k)["run"].eqNullSafe(F.get(pairs, other)["run"])
        found = F.transform(
            F.sequence(F.lit(0), F.size(pairs) - 1), lambda k: F.when(same(k, k - 1) | same(k, k + 1), F.get(pairs, k)["at"])
        )
        return F.array_sort(F.filter(found, lambda at: at.isNotNull()))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window))))
        return F.reduce(new, F.lit(0), lambda total, more: total + more)

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        repeated = with_value(with_value(ordered, twice), covered)
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeated).otherwise(0)

    return F.when(last > 0, with_value(with_value(F.transform(words, lambda w: F.xxhash64(w)), runs), count)).otherwise(0)


def common_words(documents: DataFrame) -> DataFrame:
    """(common_lang, common) with the commonest words and their counts for every language, and for all documents together (null)."""
    counts = (
        documents.select("lang", F.explode(F.transform(words_of(F.col("text")), F.lower)).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
        .where(F.col("word").rlike(r"^\p{L}+$"))
    )
    both = F.explode(F.array_distinct(F.array("lang", F.lit(None).cast("string")))).alias("common_lang")
    rank = F.row_number().over(Window.partitionBy("common_lang").orderBy(F.desc("n"), "word"))
    return (
        counts.select(both, "word", "n").groupBy("common_lang", "word").agg(F.sum("n").alias("n")).withColumn("rank", rank)
        .where(F.col("rank") <= COMMON_WORDS)
        .groupBy("common_lang").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "n"))).alias("common"))
    )


def measure_documents(documents: DataFrame) -> DataFrame:
    """``documents`` (text, lang, ...) with ``measures``: counts of the text, of its kinds of characters, and its common words.

    ``common`` has the commonest words of the text's language, ``known`` those that the text holds, as often as
    it holds them.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    common = F.broadcast(stored(common_words(documents), "common_words"))

    def kinds(rest: Column) -> Column:
        without = lambda pattern: F.length(rest) - F.length(F.regexp_replace(rest, pattern, ""))
        return F.array(F.length(rest), without(r"\p{Lu}+"), without(r"\p{Nd}+"), without(r"[#*$%&|<>]+"))

    def of(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
        return F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            # What is left without small letters and white space is short in ordinary writing.
            with_value(F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""), kinds).alias("marked"),
            with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            common["common"].alias("common"),
            F.filter(F.transform(words, F.lower), lambda w: F.array_contains(common["common"]["word"], w)).alias("known"),
        )

    joined = documents.join(common, documents["lang"].eqNullSafe(common["common_lang"]), "left")
    return joined.select(*[documents[c] for c in documents.columns if c != "measures"], with_value(words_of(text), of).alias("measures"))


def _divergence(p: Column, q: Column) -> Column:
    """One bin's share of twice the Jensen-Shannon divergence."""
    part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return part(p) + part(q)


def _char_shares() -> list[Column]:
    """Shares of small letters, capitals, digits, symbols and other characters in a text's words."""
    marked, capital, digit, symbol = (F.col("measures.marked")[i] for i in range(4))
    chars = F.col("measures.word_chars")
    return [F.try_divide(n, chars) for n in (chars - marked, capital, digit, symbol, marked - capital - digit - symbol)]


def language_references(measured: DataFrame) -> DataFrame:
    """Character shares and number of words of every language (lang), and of all documents together (null lang).

    The share of a kind of characters is its median over the language's documents, so texts of an odd
    kind do not shift it while they are fewer than half.
    """
    medians = [F.percentile_approx(share, 0.5).alias(f"share{i}") for i, share in enumerate(_char_shares())]
    both = measured.select("lang", "measures").where("lang is not null").unionByName(measured.select(F.lit(None).cast("string").alias("lang"), "measures"))
    shares = both.groupBy("lang").agg(*medians, F.sum("measures.n_words").alias("language_words"))
    return shares.select("lang", F.array(*(f"share{i}" for i in range(len(medians)))).alias("char_shares"), "language_words")


def judge_documents(measured: DataFrame) -> DataFrame:
    """The documents of ``measure_documents`` with char_distance, word_distance, base_failed and kept.

    A text fails the base rules with fewer than 20 words or with over 30 % of its words in repeated
    windows of eight.  Others are kept unless a distance to their language's reference is too great or,
    from 50 words on, common words are too few: under half the language's share by more than two sampling
    errors.  Where common words make up 15 % of a language or more, a text of 50 words without any fails.
    Texts without a language are compared with all documents together.
    """
    references = stored(language_references(measured), "language_references").withColumnRenamed("lang", "reference_lang")
    # The document's own columns stay apart from those that the rules work with.
    results = ("char_distance", "word_distance", "base_failed", "kept")
    own = F.struct(*(c for c in measured.columns if c not in results))
    joined = (
        measured.select("lang", "measures", own.alias("document"))
        .join(references, F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
        .withColumn("common", F.coalesce("measures.common.word", F.array().cast("array<string>")))
        .withColumn("common_shares", F.transform(F.coalesce("measures.common.n", F.array().cast("array<bigint>")), lambda n: n / F.col("language_words")))
    )
    n_words = F.col("measures.n_words")
    chars = sum((_divergence(share, F.col("char_shares")[i]) for i, share in enumerate(_char_shares())), F.lit(0.0))

    def words(known: Column) -> Column:
        shares = F.transform("common", lambda c: (F.size(known) - F.size(F.array_remove(known, c))) / n_words)
        common = F.reduce(F.zip_with(shares, F.col("common_shares"), _divergence), F.lit(0.0), lambda a, b: a + b)
        rest = F.reduce("common_shares", F.lit(1.0), lambda a, b: a - b)
        return common + _divergence(1 - F.size(known) / n_words, rest)

    def too_few(known: Column) -> Column:
        least = LEAST_COMMON * F.reduce("common_shares", F.lit(0.0), lambda a, b: a + b)
        return F.size(known) / n_words < least - SAMPLING_ERRORS * F.sqrt(least * (1 - least) / n_words)

    distance = lambda sums: F.sqrt(F.greatest(F.coalesce(sums, F.lit(0.0)), F.lit(0.0)) / 2)
    limit = lambda of: of[0] + of[1] / F.sqrt(F.greatest(n_words, F.lit(1)))
    return (
        joined.withColumn("char_distance", distance(chars))
        .withColumn("known", F.when(n_words >= WORDS_TO_JUDGE, with_value(F.col("measures.known"), lambda k: F.struct(words(k).alias("sums"), too_few(k).alias("few")))))
        .withColumn("word_distance", distance(F.col("known.sums")))
        .withColumn("base_failed", (n_words < LEAST_WORDS) | (100 * F.col("measures.n_repeat_words") > MOST_REPEATED * n_words))
        .withColumn(
            "kept",
            ~F.col("base_failed") & ~F.coalesce("known.few", F.lit(False))
            & (F.col("char_distance") <= limit(CHARACTER_DISTANCE)) & (F.col("word_distance") <= limit(WORD_DISTANCE)),
        )
        .select("document.*", *results)
    )


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the base rules, and whether it is kept."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    judged = judge_documents(stored(measure_documents(documents).drop("text"), "document_measures"))
    count = lambda name: F.col(f"measures.{name}").cast("long").alias(name)
    return judged.select(
        "doc_id", count("n_words"), count("word_chars"), F.col("measures.marked")[3].cast("long").alias("n_symbols"),
        count("n_dup_lines"), count("n_repeat_words"), "base_failed", "kept", "char_distance", "word_distance",
    )
