"""Import of the JSON review files of all product categories in one run.

The files are parsed once; every later step reads the typed rows.  Writes go
in this order: unreadable lines, audit rows, accepted reviews, product
statistics, and alerts last, so that alerting can't block the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow import schemas
from reviewflow.operators import summaries
from reviewflow.plans import incremental, jobs
from reviewflow.plans.loading import load_time
from reviewflow.plans.storage import append, read_if_present, stored
from reviewflow.sources import landing

COLUMNS = [*schemas.LINE_REVIEW_COLUMNS, "category"]


def import_category_files(spark: SparkSession, files: str, out: str) -> DataFrame:
    """Import the files that ``files`` names, a folder or pattern, with ``landing/<category>/`` in their paths.

    Appends to ``<out>/quarantine`` (unreadable lines with file and line
    number), ``<out>/audit`` (rejected and unreadable lines) and
    ``<out>/reviews``; rewrites ``<out>/product_stats`` and ``<out>/alerts``,
    which cover every readable line, valid or not.  Returns the review store.
    """
    lines = landing.read_json_lines(spark, files)
    judged = incremental.line_verdicts(lines, keep=("block", "place")).withColumn("category", landing.feed_category("batch_file"))
    judged = stored(judged.withColumn("line", F.when(~F.col("_ok"), F.col("line"))), "category-lines")
    blocks = judged.groupBy("batch_file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    append(landing.with_line_numbers(judged.where("NOT _ok"), blocks).select("batch_file", "line_no", "line"), f"{out}/quarantine")
    append(incremental.line_audit(judged, load_time()).select(*schemas.AUDIT_COLUMNS), f"{out}/audit")
    accepted = judged.where("_ok AND status").select(*COLUMNS)
    append(accepted, f"{out}/reviews")
    stats = summaries.product_rating_stats(summaries.with_rating(judged.where("_ok")))
    stats.write.mode("overwrite").parquet(f"{out}/product_stats")
    jobs.run_monitoring(spark.read.parquet(f"{out}/product_stats"), out)
    found = read_if_present(spark, f"{out}/reviews", accepted.schema)
    return spark.createDataFrame([], accepted.schema) if found is None else found
