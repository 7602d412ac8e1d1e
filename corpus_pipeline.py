"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes it and hands the written table
to the next stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arthrolink.llm.fuzzy_lines import without_repeated_lines
from arthrolink.llm.mixing import resampled
from arthrolink.llm.near_duplicates import without_near_duplicates
from arthrolink.llm.packing import packed_sequences
from arthrolink.llm.perplexity import good_documents
from arthrolink.llm.stages import Stages


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the length, repetition and perplexity rules."""
    return good_documents(docs, Stages(spark, "quality"))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without lines that another document or place holds; documents left without a word go."""
    left = without_repeated_lines(docs, Stages(spark, "lines"))
    left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.where(r"n_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'").select(docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return without_near_duplicates(docs, Stages(spark, "near-duplicates"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of good, poor and toxic text ask for."""
    return resampled(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), Stages(spark, "mixing"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the training window with the documents' pieces that they hold."""
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("mixing to target weights", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed sequences."""
    written = Stages(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written.keep(name.replace(" ", "-"), stage(spark, docs, data_dir))
    return docs
