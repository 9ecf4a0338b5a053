"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns token ids. Between stages the documents are written as Parquet in the
session's shared checkpoint folder, so a lost executor costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.llm import bpe, decontaminate, language_id, near_duplicates, personal_data
from gristmill.llm.staging import staged
from gristmill.sources.tables import table_path


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language: empty ones, numbers only, noise."""
    return language_id.without_noise(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return near_duplicates.keep_one(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, exactly or nearly."""
    return decontaminate.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    masked = personal_data.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, bpe.vocabulary()).withColumn("n_tokens", F.expr("octet_length(ids) div 4"))


STAGES = [("language", keep_languages), ("near copies", keep_one_copy), ("benchmark", drop_benchmark),
          ("personal data", mask_personal_data), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
