"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewflow.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps read the files, so an executor lost afterwards costs no
    recomputation of what led to them.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
