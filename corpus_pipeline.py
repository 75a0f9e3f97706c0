"""Turns raw documents into packed training sequences.

Each stage works on all that the one before it kept; its result is written as
Parquet and read again, so a stage never repeats the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewflow.llm.packing import pack_documents
from reviewflow.llm.quality_rules import good_documents
from reviewflow.llm.queries import vocabulary
from reviewflow.llm.repeated_passages import without_repeats
from reviewflow.llm.secret_scan import redact
from reviewflow.llm.simhash import one_of_each
from reviewflow.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_of_each(docs, ngram=3, max_distance=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document already holds."""
    return without_repeats(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts."""
    return redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts' tokens into sequences of at most 1024."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), 1024)


STAGES = [("quality_rules", keep_good), ("near_duplicates", keep_one_of_each), ("repeated_passages", cut_repeats),
          ("secrets", hide_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
