"""Table folders: append-only tables and versioned snapshots.

A versioned table is a folder of immutable snapshot folders plus a small
commit log.  A snapshot becomes visible only after its data is fully written
and its log row appended, so a failed write leaves the previous version
readable and never half a table.  Rewriting a table therefore never
overwrites the folder it is read from.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow.session import work_dir

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def append(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Append the rows of ``df`` to the table at ``path``."""
    df.write.format(fmt).mode("append").options(**options).save(path)


def read(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; any other failure is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, so that later steps don't repeat it."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class VersionedTable:
    """A table kept as immutable, numbered snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.log_path = f"{self.root}/_commits"

    def _log(self) -> DataFrame | None:
        return read_if_present(self.spark, self.log_path, _LOG_SCHEMA)

    def latest(self) -> tuple[int, str] | None:
        """``(version, path)`` of the newest committed snapshot, or None."""
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("version", "path").first()
        return (row["version"], row["path"]) if row else None

    def path_of(self, version: int) -> str:
        log = self._log()
        row = None if log is None else log.filter(F.col("version") == version).select("path").first()
        if row is None:
            raise KeyError(f"no committed version {version} in {self.root}")
        return row["path"]

    def read(self, version: int | None = None, part: str = "") -> DataFrame:
        """Rows of a committed snapshot (the newest by default), or of one part."""
        if version is None:
            cur = self.latest()
            if cur is None:
                raise FileNotFoundError(f"no committed version in {self.root}")
            path = cur[1]
        else:
            path = self.path_of(version)
        return self.spark.read.format(self.fmt).load(f"{path}/{part}" if part else path)

    def commit(self, df: DataFrame) -> tuple[int, str]:
        """Write ``df`` as the next snapshot and make it the newest version."""
        return self.commit_parts({"": df})

    def commit_parts(self, parts: dict[str, DataFrame]) -> tuple[int, str]:
        """Write several frames as sub-folders of one snapshot, committed together.

        ``''`` names the snapshot folder itself.  Readers see either all parts
        of the new version or none of them.
        """
        cur = self.latest()
        version = 1 if cur is None else cur[0] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        for name, df in parts.items():
            target = f"{path}/{name}" if name else path
            df.write.format(self.fmt).mode("errorifexists").save(target)
        now = _dt.datetime.now(_dt.timezone.utc)
        entry = self.spark.createDataFrame([(version, path, now)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version, path
