"""Per-review outlier scores against the other reviews of the same product.

Each review is compared with the *other* reviews of its product
(leave-one-out): the product's count, sum and sum of squares of ratings and
of cleaned text lengths are aggregated once, joined back on the product key,
and the review's own values are subtracted.  The per-product table has one row
per product, so a product holding a third of all rows adds nothing to the
shuffle; the join is broadcast by adaptive execution when that table proves
small and sort-merge joined (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.text import code_points, strip_text

MIN_OTHERS = 2
SD_FLOOR = 0.5


def _loo_z(x: str, n: str, s1: str, s2: str):
    """z-score of ``x`` against the other ``n - 1`` values (floor on the deviation)."""
    m = F.col(n) - 1
    mean = (F.col(s1) - F.col(x)) / m
    var = ((F.col(s2) - F.col(x) * F.col(x)) - m * mean * mean) / F.greatest(m - 1, F.lit(1))
    sd = F.greatest(F.sqrt(F.greatest(var, F.lit(0.0))), F.lit(SD_FLOOR))
    return (F.col(x) - mean) / sd


def review_outlier_scores(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Score every review against the other rated reviews of its product.

    ``rating_z`` and ``length_z`` are leave-one-out z-scores of the rating and
    of the cleaned text length; ``score`` is their Euclidean norm.  They are
    NULL where there is nothing to compare: without a product key or a rating
    of 1 to 5, and for products with fewer than three rated reviews.
    """
    base = rated.select("asin", "reviewerID", "unixReviewTime", F.col(rating).alias("rating"),
                        F.when(F.col(rating).between(1, 5), F.col(rating)).cast("double").alias("r"),
                        F.coalesce(code_points(strip_text("reviewText")), F.lit(0)).cast("double").alias("l"))
    per = (base.filter(F.col("asin").isNotNull() & F.col("r").isNotNull()).groupBy("asin")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("sr"), F.sum(F.col("r") * F.col("r")).alias("sr2"),
                F.sum("l").alias("sl"), F.sum(F.col("l") * F.col("l")).alias("sl2"))
           .filter(F.col("n") >= MIN_OTHERS + 1))
    j = base.join(per, "asin", "left")
    rz = F.when(F.col("r").isNotNull(), _loo_z("r", "n", "sr", "sr2"))
    lz = F.when(F.col("r").isNotNull(), _loo_z("l", "n", "sl", "sl2"))
    return (j.select("asin", "reviewerID", "unixReviewTime", F.col("rating").cast("int").alias("rating"),
                     F.col("l").cast("int").alias("text_chars"), rz.alias("rating_z"), lz.alias("length_z"))
            .withColumn("score", F.sqrt(F.col("rating_z") ** 2 + F.col("length_z") ** 2)))
