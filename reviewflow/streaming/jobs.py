"""Structured Streaming jobs over the review feed and the landing lines.

Pattern shared by every job:

* a file-source stream under the declared schema (no inference);
* a stateful aggregate whose state is checkpointed, so a restart resumes the
  same totals, windows or seen keys;
* a ``foreachBatch`` sink that writes the rows a batch changed into the
  folder ``batch_id=N`` with overwrite.  A batch replayed after a failure
  rewrites the same folder, so output is exactly once;
* readers take, per key, the row of the newest batch ("merge on read"),
  with one ``max`` aggregate.

``trigger(availableNow=True)`` drains what is there and stops; the same
functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow import schemas
from reviewflow.functions.ratings import cast_rating, half_up_ratio, stddev_from_moments, sum_of_squares
from reviewflow.operators import anomalies
from reviewflow.plans import incremental
from reviewflow.plans.loading import load_time
from reviewflow.sources import tables


def table_stream(spark: SparkSession, root: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` (a folder, or one file)."""
    path = tables.table_path(root, name)
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.removeprefix("file:")):
        return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return r.parquet(path)


def _run(stream_df: DataFrame, sink, checkpoint: str, mode: str = "update", trigger=None) -> None:
    w = (stream_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink))
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_writer(path: str):
    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return sink


def latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Merge on read: per key, the row written by the newest batch."""
    df = spark.read.parquet(path)
    cols = [c for c in df.columns if c != "batch_id"]
    rest = [c for c in cols if c not in key]
    best = df.groupBy(*key).agg(F.max(F.struct("batch_id", *rest)).alias("_b"))
    return best.select(*[F.col(c) if c in key else F.col(f"_b.{c}").alias(c) for c in cols])


# Product statistics.

def _moments(stream_df: DataFrame) -> DataFrame:
    r = cast_rating(F.col("overall")).cast("long")
    return (stream_df.groupBy("asin")
            .agg(F.count(r).alias("n"), F.sum(r).alias("s1"), sum_of_squares(r).alias("s2")))


def _stats(m: DataFrame) -> DataFrame:
    return m.select("asin", half_up_ratio(F.col("s1"), F.col("n")).alias("Average_ratings"),
                    stddev_from_moments(F.col("n"), F.col("s1"), F.col("s2")).alias("standard_dev"))


def run_product_stats(spark: SparkSession, source: DataFrame, out: str, trigger=None) -> DataFrame:
    """Keep per-product rating statistics current; returns them after the run."""
    _run(_moments(source), _batch_writer(f"{out}/moments"), f"{out}/checkpoint", trigger=trigger)
    return _stats(latest_rows(spark, f"{out}/moments", ["asin"]))


def streaming_product_stats(spark: SparkSession, root: str) -> DataFrame:
    from reviewflow.session import work_dir

    out = work_dir(spark, "streaming_product_stats")
    return run_product_stats(spark, table_stream(spark, root, "reviews", schemas.REVIEWS), out)


# Daily windows per category.

def run_daily_window_stats(spark: SparkSession, source: DataFrame, out: str, trigger=None) -> DataFrame:
    """Rows, ratings and mean per category and UTC day of ingestion, in tumbling windows.

    Every micro-batch writes the partial sums of the windows it touches, and
    readers add them up.  No window stays in memory between batches, so state
    is bounded without dropping anything: a row counts however late it comes.
    """
    r = cast_rating(F.col("overall")).cast("long")

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("category", F.window("ingested_at", "1 day").start.alias("window_start"))
         .agg(F.count(F.lit(1)).alias("reviews"), F.count(r).alias("ratings"), F.sum(r).alias("s"))
         .write.mode("overwrite").parquet(f"{out}/windows/batch_id={batch_id}"))

    _run(source, sink, f"{out}/checkpoint", mode="append", trigger=trigger)
    parts = spark.read.parquet(f"{out}/windows").groupBy("category", "window_start")
    return (parts.agg(F.sum("reviews").alias("reviews"), F.sum("ratings").alias("ratings"), F.sum("s").alias("s"))
            .select("category", "window_start", "reviews", "ratings",
                    half_up_ratio(F.col("s"), F.col("ratings")).alias("Average_ratings")))


def streaming_daily_window_stats(spark: SparkSession, root: str) -> DataFrame:
    from reviewflow.session import work_dir

    out = work_dir(spark, "streaming_daily_window_stats")
    return run_daily_window_stats(spark, table_stream(spark, root, "reviews", schemas.REVIEWS), out)


# De-duplication of repeated deliveries.

KEY = ["asin", "reviewerID", "unixReviewTime"]
TIE = ["overall", "reviewText", "reviewerName", "summary"]


def run_dedupe(spark: SparkSession, source: DataFrame, out: str, trigger=None) -> DataFrame:
    """One row per review key: the earliest-ingested version, ties broken by text.

    State holds the current best version per key; a later arrival replaces it
    only if it was ingested earlier (or ties and wins the tie-break).
    """
    cols = source.columns
    rest = [c for c in cols if c not in KEY and c not in TIE and c != "ingested_at"]
    ordering = F.struct((-F.unix_micros("ingested_at")).alias("_o"), *TIE, *rest, "ingested_at")
    best = source.groupBy(*KEY).agg(F.max(ordering).alias("_b"))
    flat = best.select(*KEY, *[F.col(f"_b.{c}").alias(c) for c in cols if c not in KEY])
    _run(flat, _batch_writer(f"{out}/rows"), f"{out}/checkpoint", trigger=trigger)
    return latest_rows(spark, f"{out}/rows", KEY).select(*cols)


def streaming_dedupe(spark: SparkSession, root: str) -> DataFrame:
    from reviewflow.session import work_dir

    out = work_dir(spark, "streaming_dedupe")
    return run_dedupe(spark, table_stream(spark, root, "reviews", schemas.REVIEWS), out)


# Anomaly rules re-evaluated per batch.

def run_anomaly_alerts(spark: SparkSession, source: DataFrame, out: str, trigger=None) -> DataFrame:
    """Keep both rules' current findings and raise an alert when the gate turns on.

    Each batch merges the products it touched into the statistics that the
    batch before it left, then rewrites the findings.  Two folders take turns,
    so a batch costs the same however long the stream has run, and a repeated
    batch starts from the same statistics again.  When the gate goes from off
    to on, the findings of that moment are kept under ``<out>/alerts`` and one
    message with them goes to the outbox.
    """
    def turn(name: str, batch_id: int) -> str:
        return f"{out}/{name}-{batch_id % 2}"

    def kept(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def sink(df: DataFrame, batch_id: int) -> None:
        current = changed = kept(df, turn("changed", batch_id))
        if batch_id > 0:
            before = spark.read.parquet(turn("moments", batch_id - 1))
            current = changed.unionByName(before.join(changed, before.asin.eqNullSafe(changed.asin), "left_anti"))
        stats = _stats(kept(current, turn("moments", batch_id)))
        gate = kept(anomalies.alert_gate(stats), f"{out}/gate/batch_id={batch_id}")
        fire = gate.first()["fire"]
        found = kept(anomalies.findings(stats).withColumn("fire", F.lit(fire)), turn("findings", batch_id))
        fired_before = batch_id > 0 and spark.read.parquet(f"{out}/gate/batch_id={batch_id - 1}").first()["fire"]
        if fire and not fired_before:
            alert = f"{out}/alerts/batch_id={batch_id}"
            found.drop("fire").write.mode("overwrite").parquet(alert)
            anomalies.alert_message(stats).write.mode("overwrite").parquet(f"{out}/outbox/batch_id={batch_id}")

    _run(_moments(source), sink, f"{out}/checkpoint", trigger=trigger)
    last = spark.read.parquet(f"{out}/gate").agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(turn("findings", last))


def streaming_anomaly_alerts(spark: SparkSession, root: str) -> DataFrame:
    from reviewflow.session import work_dir

    out = work_dir(spark, "streaming_anomaly_alerts")
    return run_anomaly_alerts(spark, table_stream(spark, root, "reviews", schemas.REVIEWS), out)


# Landing lines loaded as they arrive.

def run_review_load(spark: SparkSession, source: DataFrame, out: str, trigger=None) -> DataFrame:
    """Parse, validate and load landing lines per micro-batch; returns the store.

    Accepted lines go to ``<out>/store``, audit rows for rejected and
    unparsable lines to ``<out>/audit``, each in the batch's own folder.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        v = incremental.line_verdicts(df)
        incremental.accepted_lines(v).write.mode("overwrite").parquet(f"{out}/store/batch_id={batch_id}")
        incremental.line_audit(v, load_time()).write.mode("overwrite").parquet(f"{out}/audit/batch_id={batch_id}")

    _run(source, sink, f"{out}/checkpoint", mode="append", trigger=trigger)
    return spark.read.parquet(f"{out}/store").drop("batch_id")


def streaming_review_load(spark: SparkSession, root: str) -> DataFrame:
    from reviewflow.session import work_dir

    out = work_dir(spark, "streaming_review_load")
    return run_review_load(spark, table_stream(spark, root, "review_lines", schemas.REVIEW_LINES), out)
