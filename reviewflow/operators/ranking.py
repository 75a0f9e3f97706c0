"""Top-k and running (cumulative) reports per product.

Both shrink the data before the window: top-k relies on Spark's window group
limit, which keeps only the first ``k`` rows per product in every map task
before the shuffle; the running mean first aggregates to one row per product
and day, so a window partition holds at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.ratings import parse_votes
from reviewflow.plans.storage import stored


def top_helpful_reviews(reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` reviews with most helpful votes per product, ranked without gaps."""
    tuples = (reviews.select("asin", "reviewerID", "unixReviewTime", parse_votes("vote").alias("votes"))
              .filter(F.col("asin").isNotNull() & F.col("reviewerID").isNotNull() & (F.col("votes") >= 1))
              .distinct())
    w = Window.partitionBy("asin").orderBy(F.col("votes").desc(), F.col("reviewerID").asc(),
                                           F.col("unixReviewTime").asc_nulls_last())
    return (tuples.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("asin", F.col("rank").cast("int"), "reviewerID", "unixReviewTime", "votes"))


def running_product_mean(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Cumulative review count and exact mean rating per product up to each review day."""
    r = F.col(rating).cast("long")
    daily = (rated.filter(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
             .groupBy("asin", "unixReviewTime")
             .agg(F.count(F.lit(1)).alias("c"), F.count(r).alias("n"), F.sum(r).alias("s")))
    w = Window.partitionBy("asin").orderBy("unixReviewTime").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select("asin", "unixReviewTime", F.sum("c").over(w).alias("reviews_to_date"),
                       F.sum("n").over(w).alias("n"), F.sum("s").over(w).alias("s"))
    return cum.select("asin", "unixReviewTime", F.col("reviews_to_date").cast("long"),
                      F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_to_date"))


def numbered(df: DataFrame, *order, name: str = "number") -> DataFrame:
    """``df`` with the place of each row in ``order``, from 1 and without gaps.

    Rows are sorted over all partitions and written; only the number of rows
    in each partition, not the rows, is then summed up in one place.
    """
    placed = stored(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_id", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return placed.withColumn("_part", part).join(sizes, "_part").withColumn(name, F.col("_before") + within + 1).drop("_id", "_part", "_before")
