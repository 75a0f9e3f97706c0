"""Care for landing files: repeated deliveries, unreadable lines, reviews saved from them, and erasure."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow import schemas
from reviewflow.functions.text import trim_ascii
from reviewflow.plans.incremental import line_audit, line_verdicts
from reviewflow.plans.storage import append, read_if_present, stored
from reviewflow.sources import landing
from reviewflow.sources.json_text import fault_of, objects_of

LINE = ["batch_file", "line_no"]


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose lines all equal those of a file that arrived earlier, with that ``original``.

    Every file is reduced to the sums of two 64-bit hashes of its numbered
    lines, added up in parallel, so no task holds a file.  ``reviews`` counts
    the lines that a load would accept, and therefore store again.
    """
    hashed = lines.select("batch_file", "arrived_at", F.xxhash64("line_no", "line").alias("h"), F.xxhash64("line", "line_no", F.lit("second")).alias("g"))
    # A line that a table holds twice is still one line of its file.
    once = hashed.groupBy("batch_file", "h", "g").agg(F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n"))
    total = lambda c: F.sum(F.col(c).cast("decimal(20,0)"))
    files = stored(once.groupBy("batch_file").agg(F.struct(total("h").alias("h"), total("g").alias("g"), F.count(F.lit(1)).alias("n")).alias("content"),
                                                  F.min("arrived_at").alias("arrived_at"), F.sum("n").alias("lines")), "landing-files")
    first = files.groupBy("content").agg(F.min(F.struct("arrived_at", "batch_file")).alias("first"), F.count(F.lit(1)).alias("files")).filter("files > 1")
    repeats = (files.join(first.select("content", F.col("first.batch_file").alias("original")), "content").filter("batch_file <> original")
               .select("batch_file", "original", "arrived_at", "lines"))
    accepted = (line_verdicts(lines.join(repeats.select("batch_file"), "batch_file", "left_semi")).filter("_ok AND status")
                .groupBy("batch_file").agg(F.count(F.lit(1)).alias("reviews")))
    return repeats.join(accepted, "batch_file", "left").fillna(0, ["reviews"])


def rejected_lines(*tables: DataFrame) -> DataFrame:
    """Every line that isn't exactly one JSON object, with its ``fault`` and how many of its category share it.

    Faults are ``empty``, ``trailing text``, ``truncated`` and ``not an
    object``.  Sound lines are told by Spark's parser and never leave the JVM.
    """
    bad = [landing.malformed_lines(t) for t in tables]
    lines = bad[0]
    for more in bad[1:]:
        lines = lines.unionByName(more)
    found = stored(lines.select(landing.feed_category("batch_file").alias("category"), fault_of("line").alias("fault"), *LINE, "line")
                   .filter("fault IS NOT NULL"), "rejected-lines")
    counts = found.groupBy(F.col("category").alias("c"), F.col("fault").alias("f")).agg(F.count(F.lit(1)).alias("fault_lines"))
    return (found.join(counts, F.col("category").eqNullSafe(F.col("c")) & (F.col("fault") == F.col("f")))
            .select("category", "fault", "fault_lines", *LINE, "line"))


def replay_quarantine(spark: SparkSession, quarantined: DataFrame, state: str) -> DataFrame | None:
    """Load the reviews that complete objects at the start of quarantined lines still hold; returns the store.

    Accepted reviews go to ``<state>/store`` and audit rows of the others to
    ``<state>/audit``, each run in a folder of its own.  The run's lines are
    entered in ``<state>/ledger`` last: what a broken-off run wrote is never
    seen, and no line is loaded twice.
    """
    done = read_if_present(spark, f"{state}/ledger")
    todo = quarantined if done is None else quarantined.join(done, LINE, "left_anti")
    run_id = "r" + uuid.uuid4().hex
    path = f"{state}/runs/{run_id}"
    todo.select(*LINE, F.posexplode(objects_of("line")).alias("object_no", "line")).withColumn("object_no", F.col("object_no") + 1).write.parquet(path)
    verdicts = line_verdicts(spark.read.parquet(path), keep=("object_no",))
    (verdicts.filter("_ok AND status").select(*LINE, "object_no", *schemas.LINE_REVIEW_COLUMNS)
     .write.parquet(f"{state}/store/run_id={run_id}"))
    line_audit(verdicts).write.parquet(f"{state}/audit/run_id={run_id}")
    append(todo.select(*LINE).distinct().withColumn("run_id", F.lit(run_id)), f"{state}/ledger")
    runs = spark.read.parquet(f"{state}/ledger").select("run_id").distinct()
    return spark.read.parquet(f"{state}/store").join(runs, "run_id", "left_semi").drop("run_id")


def _upper(text: Column | str) -> Column:
    """ASCII letters in upper case; others stay, so that none of them turns into an ASCII letter."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def erasure_orders(requests: DataFrame) -> DataFrame:
    """Reviewers named by requests on ``reviewerID``: trimmed, in upper case, letters and digits only."""
    named = requests.filter("filter_column = 'reviewerID'").select(_upper(trim_ascii("filter_value")).alias("reviewer_id"))
    return named.filter(F.col("reviewer_id").rlike(r"\A[A-Z0-9]+\z")).distinct()


def erase_reviewers(orders: DataFrame, reviews: DataFrame, lines: dict[str, DataFrame], out: str) -> DataFrame:
    """Write ``reviews`` and the tables of ``lines`` to ``out`` without anything about the ordered reviewers.

    A review belongs to an order by its reviewer, a line, readable or not, if
    its text holds the order as a whole word in any case.  No version under
    ``out`` ever held the erased rows.  Returns one row per order with the
    numbers of rows and lines erased.
    """
    orders = stored(orders, "erasure-orders")
    owner = _upper(trim_ascii("reviewerID"))
    reviews.join(orders, owner == F.col("reviewer_id"), "left_anti").write.parquet(f"{out}/reviews")
    found = [reviews.select(owner.alias("reviewer_id"), F.lit(1).alias("review"), F.lit(0).alias("line"))]
    for name, table in lines.items():
        words = F.explode(F.array_distinct(F.regexp_extract_all(_upper("line"), F.lit("[A-Z0-9]+"), F.lit(0))))
        named = stored(table.select("line", words.alias("reviewer_id")).join(orders, "reviewer_id"), "named-lines")
        table.join(named.select("line").distinct(), "line", "left_anti").select(*table.columns).write.parquet(f"{out}/{name}")
        found.append(named.select("reviewer_id", F.lit(0).alias("review"), F.lit(1).alias("line")))
    counts = found[0]
    for more in found[1:]:
        counts = counts.unionByName(more)
    counts = counts.groupBy("reviewer_id").agg(F.sum("review").alias("reviews_erased"), F.sum("line").alias("lines_erased"))
    return orders.join(counts, "reviewer_id", "left").fillna(0, ["reviews_erased", "lines_erased"])
