"""Rating summaries per product, reviewer, category, month and variant.

Every summary is a single ``groupBy``: Spark aggregates partially inside each
map task and shuffles one row per key and task, so a product holding a third
of all reviews costs no more shuffle than any other key.  Ratings are the
cleaned INT ratings; NULL ratings are skipped by the aggregates, NULL keys form
their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.ratings import cast_rating, half_up_ratio, mean_half_up, stddev_half_up
from reviewflow.functions.text import code_points, strip_text
from reviewflow.functions.times import utc_day_of_seconds, utc_month_of_seconds


def with_rating(reviews: DataFrame, raw: str = "overall", out: str = "rating") -> DataFrame:
    """Add the cleaned INT rating of the delivered rating text."""
    return reviews.withColumn(out, cast_rating(F.col(raw)))


def product_reviewer_summary(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Mean and number of ratings per (asin, reviewerID)."""
    return (rated.groupBy("asin", "reviewerID")
            .agg(mean_half_up(rating).alias("Average_ratings"),
                 F.count(rating).alias("total_rating")))


def product_rating_stats(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Mean and sample standard deviation per asin, both rounded half up to 2 places."""
    return (rated.groupBy("asin")
            .agg(mean_half_up(rating).alias("Average_ratings"),
                 stddev_half_up(rating).alias("standard_dev")))


def product_rating_range(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Highest, lowest and number of ratings per asin."""
    return (rated.groupBy("asin")
            .agg(F.max(rating).cast("int").alias("max_rating"),
                 F.min(rating).cast("int").alias("min_rating"),
                 F.count(rating).alias("counts")))


def rating_histogram(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Counts of ratings 1..5, of other values and of NULL per asin."""
    r = F.col(rating)
    return (rated.groupBy("asin")
            .agg(*[F.count_if(r == k).alias(f"n{k}") for k in range(1, 6)],
                 F.count_if(r.isNotNull() & ~r.between(1, 5)).alias("n_other"),
                 F.count_if(r.isNull()).alias("n_null")))


def reviewer_rating_stats(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Activity and rating profile per reviewerID.

    The single distinct aggregate is planned by Spark as a two-level
    aggregation (first on reviewer and product, then on reviewer), with no
    ``Expand`` of the input.
    """
    return (rated.groupBy("reviewerID")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(rating).alias("ratings"),
                 mean_half_up(rating).alias("Average_ratings"),
                 F.count_distinct("asin").alias("products"),
                 F.min("unixReviewTime").alias("first_day"),
                 F.max("unixReviewTime").alias("last_day")))


def category_rating_stats(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows, distinct products, mean and deviation per category feed."""
    return (rated.groupBy("category")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("asin").alias("products"),
                 mean_half_up(rating).alias("Average_ratings"),
                 stddev_half_up(rating).alias("standard_dev")))


def monthly_product_ratings(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Reviews, ratings and mean per (asin, UTC month of the review day)."""
    return (rated.filter(F.col("unixReviewTime").isNotNull())
            .groupBy("asin", utc_month_of_seconds("unixReviewTime").alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(rating).alias("ratings"),
                 mean_half_up(rating).alias("Average_ratings")))


def style_variant_stats(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Reviews and mean rating per (asin, size, color, format) over rows with a style."""
    return (rated.filter(F.col("style").isNotNull())
            .groupBy("asin", F.col("style.size").alias("size"), F.col("style.color").alias("color"),
                     F.col("style.format").alias("format"))
            .agg(F.count(F.lit(1)).alias("reviews"), mean_half_up(rating).alias("Average_ratings")))


def image_review_share(reviews: DataFrame) -> DataFrame:
    """Share of each product's rows that carry at least one image."""
    has = F.coalesce(F.size("image") > 0, F.lit(False))
    return (reviews.groupBy("asin")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(has).alias("with_images"))
            .withColumn("share", F.col("with_images") / F.col("reviews")))


def verified_rating_gap(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Rounded mean of verified and unverified ratings per product, and their gap."""
    r = F.col(rating).cast("long")
    v = F.col("verified")
    g = (rated.filter(F.col("asin").isNotNull() & v.isNotNull() & F.col(rating).isNotNull())
         .groupBy("asin")
         .agg(F.sum(F.when(v, r)).alias("sv"), F.count_if(v).alias("nv"),
              F.sum(F.when(~v, r)).alias("su"), F.count_if(~v).alias("nu")))
    return (g.filter((F.col("nv") > 0) & (F.col("nu") > 0))
            .select("asin", half_up_ratio(F.col("sv"), F.col("nv")).alias("mean_verified"),
                    half_up_ratio(F.col("su"), F.col("nu")).alias("mean_unverified"))
            .withColumn("gap", F.col("mean_verified") - F.col("mean_unverified")))


def text_length_by_rating(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Rows, mean and maximum cleaned text length per valid rating."""
    n = code_points(strip_text("reviewText"))
    return (rated.filter(F.col(rating).between(1, 5) & F.col("reviewText").isNotNull())
            .groupBy(F.col(rating).alias("rating"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg(n).alias("avg_chars"),
                 F.max(n).cast("int").alias("max_chars")))


def late_arrivals(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Per category: rows, rows stored more than ``days`` after the review day, share."""
    late = (F.col("unixReviewTime").isNotNull()
            & (F.unix_micros("ingested_at") > (F.col("unixReviewTime") + days * 86400) * F.lit(1_000_000)))
    return (reviews.groupBy("category")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"))
            .withColumn("late_share", F.col("late_rows") / F.col("rows")))


def uniform_raters(rated: DataFrame, rating: str = "rating", min_ratings: int = 5) -> DataFrame:
    """Reviewers with at least ``min_ratings`` ratings that are all the same value."""
    return (rated.filter(F.coalesce(F.col("reviewerID"), F.lit("")) != "")
            .groupBy("reviewerID")
            .agg(F.count(rating).alias("ratings"), F.min(rating).alias("lo"), F.max(rating).alias("hi"))
            .filter((F.col("ratings") >= min_ratings) & (F.col("lo") == F.col("hi")))
            .select("reviewerID", "ratings", F.col("lo").cast("int").alias("rating")))


def reviewer_daily_bursts(reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Reviewers who post at least ``min_reviews`` reviews on one UTC day.

    Many reviews from one account in a single day are a common sign of paid or
    automated reviewing.  One row per reviewer and day at or over the bar,
    with the number of reviews and of distinct products.  Rows without a
    reviewer id or a review time are left out.  One ``groupBy`` on (reviewer,
    day): a reviewer holding a third of all rows is merged from per-task
    partial counts.
    """
    return (reviews.filter((F.coalesce(F.col("reviewerID"), F.lit("")) != "") & F.col("unixReviewTime").isNotNull())
            .groupBy("reviewerID", utc_day_of_seconds("unixReviewTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("asin").alias("products"))
            .filter(F.col("reviews") >= min_reviews))
