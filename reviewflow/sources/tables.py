"""Readers for the review tables kept as Parquet under one root folder.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reads are lazy: Catalyst prunes columns and pushes filters into the Parquet
scan, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    df = spark.read.parquet(table_path(root, name))
    # Select in declared order so downstream code sees a stable layout.
    return df.select(*[f.name for f in schema.fields])


def reviews(spark: SparkSession, root: str) -> DataFrame:
    """The stored review feed, one row per delivered review."""
    return _read(spark, root, "reviews", schemas.REVIEWS)


def products(spark: SparkSession, root: str) -> DataFrame:
    """The product catalog, one row per product."""
    return _read(spark, root, "products", schemas.PRODUCTS)


def review_lines(spark: SparkSession, root: str) -> DataFrame:
    """Incoming landing batch files, one row per JSON line."""
    return _read(spark, root, "review_lines", schemas.REVIEW_LINES)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines that earlier loads set aside as unreadable."""
    return _read(spark, root, "quarantined_lines", schemas.QUARANTINED_LINES)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows that earlier loads wrote."""
    return _read(spark, root, "audit_log", schemas.AUDIT)


def update_requests(spark: SparkSession, root: str) -> DataFrame:
    """Queued edits to the stored reviews."""
    return _read(spark, root, "update_requests", schemas.UPDATE_REQUESTS)
