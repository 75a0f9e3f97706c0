"""End-to-end jobs: the review ETL run, the monitoring run, loads and store rewrites.

Each ``run_*`` function takes input DataFrames and output folders.  The
functions named after a job take a session and the folder of input tables,
run the job into a fresh folder under the shared checkpoint root, and return
what the job stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow import schemas
from reviewflow.operators import anomalies, cleaning, duplicates, summaries, validation
from reviewflow.plans import feed_care, incremental, loading, store_ops
from reviewflow.plans.storage import VersionedTable, append, read_if_present, stored
from reviewflow.session import work_dir
from reviewflow.sources import landing, tables


def run_monitoring(stats: DataFrame, out: str, require: str = "all") -> DataFrame:
    """Rules, gate and alert table over product statistics; one message if the gate fires.

    The alert table is rewritten on every run (empty when the gate does not
    fire); the message's parts are appended to ``<out>/outbox``.
    """
    spark = stats.sparkSession
    alerts_path = f"{out}/alerts"
    anomalies.alert_report(stats, require).write.mode("overwrite").parquet(alerts_path)
    append(anomalies.alert_message(stats, require).withColumn("sent_at", F.current_timestamp()), f"{out}/outbox")
    return spark.read.parquet(alerts_path)


def run_review_etl(raw: DataFrame, out: str, require: str = "all") -> DataFrame:
    """Clean, summarise, monitor, validate and load one review feed.

    Writes ``<out>/product_stats`` (over all input rows), ``<out>/audit``
    (rejections first), ``<out>/reviews`` (accepted rows) and, last, the
    alert table and message, so a monitoring failure cannot block the load.
    Returns the review store.  The input is read from its source by each
    branch instead of being cached: Catalyst prunes every branch to the
    columns it needs, which costs less than materialising the whole feed.
    """
    spark = raw.sparkSession
    stats = summaries.product_rating_stats(summaries.with_rating(raw))
    stats.write.mode("overwrite").parquet(f"{out}/product_stats")
    validated = validation.clean_and_validate(raw, cleaning.clean_reviews)
    loading.bulk_load(validated, f"{out}/reviews", f"{out}/audit")
    run_monitoring(spark.read.parquet(f"{out}/product_stats"), out, require)
    return _store(spark, f"{out}/reviews", _clean_schema(raw))


def _store(spark: SparkSession, path: str, schema) -> DataFrame:
    """The review store at ``path``, empty if no load has accepted a row yet."""
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def _clean_schema(raw: DataFrame):
    return cleaning.clean_reviews(raw).schema


# Jobs over the tables of one root folder.

def review_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole review job into a fresh output folder; returns the review store."""
    raw = spark.read.schema(schemas.REVIEWS).parquet(tables.table_path(root, "reviews"))
    return run_review_etl(raw, work_dir(spark, "review_etl_run"))


def anomaly_alert_run(spark: SparkSession, root: str) -> DataFrame:
    """The monitoring job; returns the alert table it wrote.

    The statistics are stored first, so rules, gate and message read a few
    numbers per product and the reviews are scanned once.
    """
    out = work_dir(spark, "anomaly_alert_run")
    stats = summaries.product_rating_stats(summaries.with_rating(tables.reviews(spark, root)))
    stats.write.parquet(f"{out}/product_stats")
    return run_monitoring(spark.read.parquet(f"{out}/product_stats"), out)


def bulk_review_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate every review, audit rejections, append accepted rows; returns the store."""
    out = work_dir(spark, "bulk_review_load")
    raw = tables.reviews(spark, root)
    loading.bulk_load(validation.clean_and_validate(raw, cleaning.clean_reviews), f"{out}/reviews", f"{out}/audit")
    return _store(spark, f"{out}/reviews", _clean_schema(raw))


def audit_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Append an audit row for every rejected review; returns the audit table."""
    audit = f"{work_dir(spark, 'audit_rejections')}/audit"
    validated = validation.clean_and_validate(tables.reviews(spark, root), cleaning.clean_reviews)
    append(loading.rejection_audit(validated, at=loading.load_time()), audit)
    return spark.read.schema(schemas.AUDIT).parquet(audit)


def json_review_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed review rows of the landing lines; the other lines go to a quarantine table."""
    return scan_lines(tables.review_lines(spark, root), f"{work_dir(spark, 'json_review_scan')}/quarantine")


def scan_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Parse landing lines, appending those that are not one JSON object to ``quarantine`` with file and line number."""
    append(landing.malformed_lines(lines), quarantine)
    return landing.parse_lines(lines)


def selective_review_load(spark: SparkSession, root: str, asin: str | None = None) -> DataFrame:
    """Load the reviews of one product; returns the audit rows written for them.

    With no ``asin`` given, the product with the most review rows is chosen,
    found by an aggregate rather than by position.
    """
    reviews = tables.reviews(spark, root)
    if asin is None:
        top = (reviews.filter(F.col("asin").isNotNull()).groupBy("asin").count()
               .orderBy(F.col("count").desc(), F.col("asin")).select("asin").first())
        asin = None if top is None else top["asin"]
    out = work_dir(spark, "selective_review_load")
    validated = validation.clean_and_validate(reviews, cleaning.clean_reviews)
    chosen = F.col("asin") == F.lit(asin) if asin is not None else F.lit(False)
    loading.selective_load(validated, chosen, f"{out}/reviews", f"{out}/audit")
    return spark.read.schema(schemas.AUDIT).parquet(f"{out}/audit")


def export_product_stats(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the Parquet export of per-product statistics; returns it read back."""
    target = target or f"{work_dir(spark, 'export_product_stats')}/product_stats"
    stats = summaries.product_rating_stats(summaries.with_rating(tables.reviews(spark, root)))
    stats.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedupe_review_store(spark: SparkSession, root: str) -> DataFrame:
    """Store the feed, then replace it with one row per review key (newest version)."""
    store = VersionedTable(spark, work_dir(spark, "dedupe_review_store"))
    store.commit(tables.reviews(spark, root))
    _, path = store.commit(duplicates.latest_per_key(store.read()))
    return spark.read.parquet(path)


def upsert_review_batch(spark: SparkSession, root: str) -> DataFrame:
    """Merge all parsed landing lines into the de-duplicated store; new version."""
    store = VersionedTable(spark, work_dir(spark, "upsert_review_batch"))
    store.commit(duplicates.latest_per_key(tables.reviews(spark, root)))
    _, path = store.commit(store_ops.upsert(store.read(), _incoming(spark, root)))
    return spark.read.parquet(path)


def update_nested_fields(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned feed, correct sizes and formats inside the variants, and hide the reviews that show one image.

    A stray space before '50 ml' goes, a missing format becomes 'unknown', and
    reviews with the first image URL in order get the flag 'hidden'.
    """
    store = VersionedTable(spark, work_dir(spark, "update_nested_fields"))
    store.commit(cleaning.clean_reviews(tables.reviews(spark, root)))
    now = store.read()
    first_image = now.agg(F.min(F.array_min("image"))).first()[0]
    now = store_ops.update_where(now, "style.size", " 50 ml", "style.size", "50 ml")
    now = store_ops.update_where(now, "style.format", None, "style.format", "unknown")
    flag = {"moderation_flag": T.StringType()}
    now = (now.withColumn("moderation_flag", F.lit(None).cast("string")) if first_image is None
           else store_ops.update_where(now, "image", first_image, "moderation_flag", "hidden", flag))
    _, path = store.commit(now)
    return spark.read.parquet(path)


def alert_message(spark: SparkSession, root: str) -> DataFrame:
    """The message that monitoring sends, in parts, with every deviation finding."""
    return anomalies.alert_message(stored(summaries.product_rating_stats(summaries.with_rating(tables.reviews(spark, root))), "product-stats"))


def _incoming(spark: SparkSession, root: str) -> DataFrame:
    """The parsed landing lines, ingested when their file arrived."""
    return (landing.parse_lines(tables.review_lines(spark, root), keep=("arrived_at",))
            .withColumn("category", landing.feed_category("batch_file")).withColumn("ingested_at", F.col("arrived_at")))


def review_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Write and return every version of each review, stored or landed, with its period."""
    path = f"{work_dir(spark, 'review_version_history')}/history"
    store_ops.version_history(tables.reviews(spark, root), _incoming(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def apply_update_requests(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned feed, apply the queued requests, return the new version."""
    store = VersionedTable(spark, work_dir(spark, "apply_update_requests"))
    store.commit(cleaning.clean_reviews(tables.reviews(spark, root)))
    return store_ops.apply_update_requests(spark, store, tables.update_requests(spark, root))


def retrieve_review_fields(spark: SparkSession, root: str, field: str = "overall", mode=1) -> DataFrame:
    """Store the cleaned feed and read every row back with one field kept, dropped or replaced."""
    store = VersionedTable(spark, work_dir(spark, "retrieve_review_fields"))
    store.commit(cleaning.clean_reviews(tables.reviews(spark, root)))
    return store_ops.retrieve_fields(store.read(), field, mode)


def quarantine_replay(spark: SparkSession, root: str) -> DataFrame:
    """Load what can still be read from quarantined lines into a fresh store; returns the stored reviews."""
    return feed_care.replay_quarantine(spark, tables.quarantined_lines(spark, root), work_dir(spark, "quarantine_replay"))


def erase_reviewer_data(spark: SparkSession, root: str) -> DataFrame:
    """Write reviews and landing lines without the reviewers that update requests name; returns what went, by reviewer."""
    lines = {"review_lines": tables.review_lines(spark, root), "quarantined_lines": tables.quarantined_lines(spark, root)}
    orders = feed_care.erasure_orders(tables.update_requests(spark, root))
    return feed_care.erase_reviewers(orders, tables.reviews(spark, root), lines, work_dir(spark, "erase_reviewer_data"))


def incremental_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every landing file exactly once into a fresh store; returns the stored lines."""
    state = work_dir(spark, "incremental_batch_load")
    return incremental.incremental_batch_load(spark, tables.review_lines(spark, root), state)


def incremental_product_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of the stored reviews with every landing file folded in."""
    state = work_dir(spark, "incremental_product_stats")
    incremental.start_stats(spark, tables.reviews(spark, root), state)
    incremental.fold_files(spark, tables.review_lines(spark, root), state)
    return incremental.current_stats(spark, state)
