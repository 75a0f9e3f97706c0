"""Reports that set parts of one product's, reviewer's or day's rows against each other.

Each starts from one grouped aggregate, so later steps (windows, joins) meet a
few numbers per key and never the reviews themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.ratings import half_up_ratio
from reviewflow.functions.times import utc_day, utc_month_of_seconds
from reviewflow.operators.validation import MESSAGES


def _difference(a: str, b: str):
    """``a - b`` of two means rounded to two decimals, free of binary rounding."""
    return (F.col(a).cast("decimal(14,2)") - F.col(b).cast("decimal(14,2)")).cast("double")


def product_rating_drift(rated: DataFrame, stars: float = 1.0) -> DataFrame:
    """Months whose mean rating is at least ``stars`` away from the product's mean of all earlier months.

    Means are exact and rounded half up to two decimals before they are
    compared.  Rows without a rating, product or review time are left out; a
    product's first month has nothing to compare with and never appears.
    """
    months = (rated.filter(F.col("asin").isNotNull() & F.col("rating").isNotNull() & F.col("unixReviewTime").isNotNull())
              .groupBy("asin", utc_month_of_seconds("unixReviewTime").alias("month"))
              .agg(F.count("rating").alias("ratings"), F.sum(F.col("rating").cast("long")).alias("total")))
    earlier = Window.partitionBy("asin").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return (months.withColumn("n", F.sum("ratings").over(earlier)).withColumn("s", F.sum("total").over(earlier))
            .filter(F.col("n") > 0)
            .select("asin", "month", "ratings", half_up_ratio(F.col("total"), F.col("ratings")).alias("month_mean"),
                    half_up_ratio(F.col("s"), F.col("n")).alias("earlier_mean"))
            .withColumn("change", _difference("month_mean", "earlier_mean"))
            .filter(F.abs("change") >= stars))


def verified_share_by_product(rated: DataFrame) -> DataFrame:
    """Share of verified purchases per product, and how their mean rating differs from the others'.

    The share leaves out rows that do not say whether the purchase was
    verified.  A mean is NULL where its side has no rating, and so is the gap.
    """
    rating, verified = F.col("rating").cast("long"), F.col("verified")

    def mean(side):
        return half_up_ratio(F.sum(F.when(side, rating)), F.count(F.when(side, rating)))

    return (rated.filter(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(verified).alias("verified_reviews"),
                 F.try_divide(F.count_if(verified), F.count(verified)).alias("verified_share"),
                 mean(verified).alias("mean_verified"), mean(~verified).alias("mean_unverified"))
            .withColumn("gap", _difference("mean_verified", "mean_unverified")))


def reviewer_category_spread(reviews: DataFrame) -> DataFrame:
    """Categories per reviewer and the share of reviews in the largest; ties go to the first name.

    Tells specialists from accounts that review everything.
    """
    per_category = (reviews.filter(F.coalesce(F.col("reviewerID"), F.lit("")) != "")
                    .groupBy("reviewerID", "category").agg(F.count(F.lit(1)).alias("n")))
    largest = F.min(F.struct((-F.col("n")).alias("minus"), "category"))
    return (per_category.groupBy("reviewerID")
            .agg(F.sum("n").alias("reviews"), F.count("category").alias("categories"), largest.alias("top"))
            .select("reviewerID", "reviews", "categories", F.col("top.category").alias("top_category"),
                    (-F.col("top.minus") / F.col("reviews")).alias("top_share")))


def load_audit_trend(audit: DataFrame) -> DataFrame:
    """Rejected rows per load day and validation message, zero where a day has none.

    Every day with an audit row counts as a load day.  A row with several
    messages counts once under each of them.
    """
    hit = [F.count_if((F.col("status") == "error") & F.array_contains("error_desc", m)).alias(f"m{i}")
           for i, m in enumerate(MESSAGES)]
    days = audit.groupBy(utc_day("inserted_time").alias("load_day")).agg(*hit)
    counts = F.array(*[F.struct(F.lit(m).alias("message"), F.col(f"m{i}").alias("rejected"))
                       for i, m in enumerate(MESSAGES)])
    return days.select("load_day", F.inline(counts))
