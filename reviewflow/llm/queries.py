"""The corpus operators with production settings, over a folder of tables.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, and returns one row for each document, page, query
hit or piece, with digests in place of long results.  Vocabularies are read
from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm import (
    curve_search,
    merge_dropout,
    packing,
    perplexity,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    url_templates,
)
from reviewflow.session import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the bytes that repeat a passage of an earlier document, and a digest of the rest."""
    return repeated_passages.repeated_bytes(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the counts behind the quality rules and whether it is kept."""
    return quality_rules.judge_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document, its place in a training sequence of at most 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), vocabulary("byte_bpe_50k.tiktoken"), 1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the secrets of each kind and where all of them stand."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"), ["doc_id"])
    counts = [F.expr(f"CAST(size(filter(shapes, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}")
              for kind in secret_scan.KINDS]
    return found.select("row.doc_id", *counts, F.sha2(secret_scan.listed("shapes"), 256).alias("base_sha256"),
                        secret_scan.listed("spans").alias("spans"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its SimHash and the smallest id of the near-duplicates it belongs to."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), ngram=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Per document, where its token ids stand in freshly written token files, and a checksum of what is read back."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), vocabulary("word_bpe_49k.json"), 2, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", F.expr("CAST(length(ids) div 4 AS BIGINT)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


#: Verdicts on hosts with their subdomains, and paths below them.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
             ("block", "com/de/")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per page, whether its URL is allowed, and by which rule if any."""
    return url_templates.judge_urls(_table(spark, root, "pages"), URL_RULES)


def varied_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its token ids under merge dropout, and whether they decode to the text."""
    return merge_dropout.encode_with_dropout(_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its perplexity under a model of documents labelled good and not toxic, and whether it is kept."""
    labels = _table(spark, root, "labels")
    return perplexity.judge_by_perplexity(_table(spark, root, "documents"), labels.where("quality = 1 AND toxic = 0"),
                                          labels.where("quality = 0 OR toxic = 1"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector, its 20 nearest others by inner product."""
    return curve_search.nearest(_table(spark, root, "embeddings"), every=20, k=20)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how likely it is toxic; every fifth or so, by a checksum of its id, has no part in the training."""
    docs, checksum = _table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5
    model = toxicity.learn(docs, _table(spark, root, "labels").where(checksum != 0))
    return toxicity.score_toxicity(docs, model).select("doc_id", (checksum == 0).alias("held_out"), "score",
                                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
