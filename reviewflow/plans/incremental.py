"""Incremental loading of landing batch files, exactly once per file.

State lives under one folder:

* ``ledger``   - one row per loaded file and the run that loaded it;
* ``store``    - accepted review lines, one sub-folder per run (``run_id=...``);
* ``audit``    - audit rows of rejected and unparsable lines, per run.

A run picks the files not in the ledger, writes their store and audit rows
into its own run folders, and only then appends the files to the ledger.  The
ledger append is the commit: readers see only runs named in the ledger, so a
run that stops half-way leaves nothing visible and its files are simply
loaded again by the next run.  No file is loaded twice or skipped, however
often the job is stopped and restarted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow import schemas
from reviewflow.functions.ratings import cast_rating, half_up_ratio, stddev_from_moments, sum_of_squares
from reviewflow.operators import cleaning, validation
from reviewflow.plans.loading import ERROR, audit_rows, load_time
from reviewflow.plans.storage import VersionedTable, append, read_if_present
from reviewflow.sources import landing

MALFORMED_MSG = "line is not a JSON object"
STORE_COLUMNS = ["batch_file", "line_no"] + schemas.LINE_REVIEW_COLUMNS


def line_verdicts(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line tagged ``_ok`` (one JSON object) and, if so, cleaned and validated."""
    tagged = landing.split_lines(lines, keep)
    return validation.clean_and_validate(tagged, cleaning.clean_reviews)


def line_audit(verdicts: DataFrame, at=None) -> DataFrame:
    """Audit rows for rejected lines (their errors) and unparsable lines."""
    bad = verdicts.filter(~F.col("_ok") | ~F.col("status"))
    errors = F.when(F.col("_ok"), F.col("errors")).otherwise(F.array(F.lit(MALFORMED_MSG)))
    return audit_rows(bad, F.lit(ERROR), errors, at=at,
                      asin=F.when(F.col("_ok"), F.col("asin")), extra=("batch_file", "line_no"))


def accepted_lines(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("_ok") & F.col("status")).select(*STORE_COLUMNS)


def committed(spark: SparkSession, state: str, table: str) -> DataFrame | None:
    """Rows of ``store`` or ``audit`` written by committed runs only."""
    ledger = read_if_present(spark, f"{state}/ledger")
    data = read_if_present(spark, f"{state}/{table}")
    if ledger is None or data is None:
        return None
    runs = ledger.select("run_id").distinct()
    return data.join(runs, "run_id", "left_semi").drop("run_id")


def load_new_files(spark: SparkSession, lines: DataFrame, state: str, max_files: int | None = None) -> int:
    """Load the landing files not yet in the ledger; returns the number loaded.

    ``max_files`` bounds one run (files are taken in arrival order), which
    lets a scheduler spread a backlog over several runs.
    """
    state = state.rstrip("/")
    files = lines.groupBy("batch_file").agg(F.min("arrived_at").alias("arrived_at"))
    ledger = read_if_present(spark, f"{state}/ledger")
    pending = files if ledger is None else files.join(ledger.select("batch_file"), "batch_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("arrived_at", "batch_file").limit(max_files)
    run_id = "r" + uuid.uuid4().hex
    # Fix the file list of this run on shared storage, so both writes below
    # and the ledger commit see exactly the same files.
    run_files = f"{state}/runs/{run_id}"
    pending.write.parquet(run_files)
    pending = spark.read.parquet(run_files)
    n = pending.count()
    if n == 0:
        return 0
    todo = lines.join(pending.select("batch_file"), "batch_file", "left_semi")
    v = line_verdicts(todo)
    at = load_time()
    accepted_lines(v).write.mode("overwrite").parquet(f"{state}/store/run_id={run_id}")
    line_audit(v, at).write.mode("overwrite").parquet(f"{state}/audit/run_id={run_id}")
    append(pending.select("batch_file", F.lit(run_id).alias("run_id"), at.alias("loaded_at")),
           f"{state}/ledger")
    return n


def incremental_batch_load(spark: SparkSession, lines: DataFrame, state: str,
                           max_files: int | None = None) -> DataFrame:
    """Run loads until every landing file is loaded; return the store rows."""
    while load_new_files(spark, lines, state, max_files) > 0:
        pass
    store = committed(spark, state, "store")
    return accepted_lines(line_verdicts(lines.limit(0))) if store is None else store


# Running product statistics kept as mergeable moments.

def moments(rows: DataFrame, raw: str = "overall") -> DataFrame:
    """Per asin: rows, non-NULL ratings, their sum and sum of squares."""
    r = cast_rating(F.col(raw)).cast("long")
    return (rows.groupBy("asin")
            .agg(F.count(r).alias("n"), F.sum(r).alias("s1"), sum_of_squares(r).alias("s2")))


def merge_moments(*parts: DataFrame) -> DataFrame:
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("asin").agg(F.sum("n").alias("n"), F.sum("s1").alias("s1"), F.sum("s2").alias("s2"))


def stats_from_moments(m: DataFrame) -> DataFrame:
    return m.select("asin", half_up_ratio(F.col("s1"), F.col("n")).alias("Average_ratings"),
                    stddev_from_moments(F.col("n"), F.col("s1"), F.col("s2")).alias("standard_dev"))


def start_stats(spark: SparkSession, reviews: DataFrame, state: str) -> None:
    """Initialise the running statistics from the stored reviews."""
    empty = spark.createDataFrame([], "batch_file string")
    VersionedTable(spark, f"{state}/stats").commit_parts({"moments": moments(reviews), "files": empty})


def fold_files(spark: SparkSession, lines: DataFrame, state: str) -> int:
    """Fold every not-yet-folded landing file into the statistics; one new version.

    Statistics and the list of folded files are committed as one snapshot, so
    a file is counted exactly once even across failures.  Returns the number
    of files folded.
    """
    t = VersionedTable(spark, f"{state}/stats")
    old_m, old_f = t.read(part="moments"), t.read(part="files")
    new_files = lines.select("batch_file").distinct().join(old_f, "batch_file", "left_anti")
    run = f"{state}/runs/{uuid.uuid4().hex}"
    new_files.write.parquet(run)
    new_files = spark.read.parquet(run)
    n = new_files.count()
    if n == 0:
        return 0
    parsed = landing.parse_lines(lines.join(new_files, "batch_file", "left_semi"))
    t.commit_parts({"moments": merge_moments(old_m, moments(parsed)),
                    "files": old_f.unionByName(new_files)})
    return n


def current_stats(spark: SparkSession, state: str) -> DataFrame:
    return stats_from_moments(VersionedTable(spark, f"{state}/stats").read(part="moments"))
