"""Loading validated reviews into the review store, with an audit log.

The order of writes follows the job's contract with its readers: audit rows
for rejected reviews first, then the accepted reviews, and success audit rows
only after the reviews they describe are stored.  Each table is written by
one distributed write; no rows pass through the driver.

A failed store write is audited with one error row (empty ``asin``, the
failure text as the only error) and then re-raised, so callers see it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow import schemas
from reviewflow.operators.validation import accepted, rejected
from reviewflow.plans.storage import append

SUCCESS = "Successfully Inserted"
ERROR = "error"


def load_time() -> Column:
    """The time of one load, fixed on the driver so every audit row of the
    load (written or returned) carries the same value."""
    return F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp")


def audit_rows(df: DataFrame, status: Column, errors: Column, at: Column | None = None,
               asin: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Audit records ``(asin, status, error_desc, isTransformed, inserted_time)``.

    ``at`` defaults to ``current_timestamp()``, which Spark fixes once per
    query, so every row of one write shares one time.
    """
    return df.select(
        (F.col("asin") if asin is None else asin).cast("string").alias("asin"),
        status.cast("string").alias("status"),
        errors.cast("array<string>").alias("error_desc"),
        F.lit(0).cast("int").alias("isTransformed"),
        (F.current_timestamp() if at is None else at).alias("inserted_time"),
        *extra,
    )


def rejection_audit(validated: DataFrame, at: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Audit rows for every rejected review, errors in validation order."""
    return audit_rows(rejected(validated), F.lit(ERROR), F.col("errors"), at=at, extra=extra)


def _failure_row(spark, exc: BaseException) -> DataFrame:
    return spark.createDataFrame([("", ERROR, [str(exc)], 0)],
                                 "asin string, status string, error_desc array<string>, isTransformed int") \
        .withColumn("inserted_time", F.current_timestamp())


def _write_store(rows: DataFrame, store: str, audit: str, fmt: str) -> None:
    try:
        append(rows, store, fmt)
    except Exception as exc:
        append(_failure_row(rows.sparkSession, exc).select(*schemas.AUDIT_COLUMNS), audit)
        raise


def bulk_load(validated: DataFrame, store: str, audit: str, fmt: str = "parquet") -> DataFrame:
    """Audit every rejected review, then append the accepted ones to the store.

    Returns the accepted rows (what was appended).  Nothing is appended when
    no row is accepted.  Loading twice appends everything twice.
    """
    append(rejection_audit(validated, at=load_time()), audit)
    good = accepted(validated)
    if not good.isEmpty():
        _write_store(good, store, audit, fmt)
    return good


def selective_load(validated: DataFrame, chosen: Column, store: str, audit: str,
                   fmt: str = "parquet") -> DataFrame:
    """Validate-and-load for the rows matching ``chosen``; audit every chosen row.

    Rejected rows are audited first, valid rows are appended, and only then
    are their success rows written.  Returns the audit rows of the chosen rows
    (one per row, repeats kept).
    """
    at = load_time()
    picked = validated.filter(F.coalesce(chosen, F.lit(False)))
    bad_audit = rejection_audit(picked, at=at)
    append(bad_audit, audit)
    good = accepted(picked)
    ok_audit = audit_rows(good, F.lit(SUCCESS), F.array().cast("array<string>"), at=at)
    if not good.isEmpty():
        _write_store(good, store, audit, fmt)
        append(ok_audit, audit)
    return bad_audit.unionByName(ok_audit)
