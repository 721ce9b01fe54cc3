"""From raw documents to a training mix: quality, near copies, benchmark passages, personal data, source weights.

Every stage is a function of (spark, documents, data folder).  Its result is written as Parquet and
read again as the next stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontamination import without_benchmark
from ledgerline.llm.jaccard_join import one_per_group
from ledgerline.llm.personal_data import redacted
from ledgerline.llm.quality_classifier import KEEP_SCORE, fit_quality_model, score_quality
from ledgerline.llm.source_mix import mixed_documents
from ledgerline.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a model of the quality labels rejects."""
    model = fit_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model).where(F.col("quality_score") >= KEEP_SCORE).drop("quality_score")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group linked by shingle similarity."""
    return one_per_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again."""
    masked = redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that the sources meet their target weights, with each one's place in the training order."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is the training mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
