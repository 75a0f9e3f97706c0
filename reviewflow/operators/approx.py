"""Sketch-based and word-frequency reports.

Distinct reviewers use HyperLogLog++ (``approx_count_distinct``), whose
per-group buffer is fixed by the requested error, so memory does not grow with
a product's review count.  Quantiles use Spark's mergeable percentile sketch.
Word counts are exact: a word count aggregates partially in every task, and
the vocabulary, not the text volume, bounds the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.text import code_points, strip_text, words

# Relative standard error of the distinct-count sketch: 3% keeps 95% of
# estimates within about 6% of the truth with a 1.6 KB buffer per product.
DISTINCT_RSD = 0.03
# Rank accuracy of the quantile sketch: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 1000


def approx_distinct_reviewers(reviews: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL reviewer ids per non-NULL product."""
    return (reviews.filter(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.approx_count_distinct("reviewerID", rsd).cast("long").alias("reviewers_est")))


def approx_text_length_quantiles(reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of cleaned text length per category."""
    n = code_points(strip_text("reviewText")).alias("n")
    q = (reviews.filter(F.col("reviewText").isNotNull()).select("category", n)
         .groupBy("category")
         .agg(F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("category", *[F.col("q")[i].cast("int").alias(name)
                                  for i, name in enumerate(["p50", "p90", "p99"])])


def word_occurrences(df: DataFrame, text: str = "reviewText", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence of the cleaned, lower-cased text."""
    return df.select(*keep, F.explode(words(F.col(text))).alias("word"))


def word_counts_by_rating(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Occurrences of each word in texts of each valid rating (1 to 5)."""
    occ = word_occurrences(rated.filter(F.col(rating).between(1, 5)).withColumnRenamed(rating, "rating"),
                           keep=("rating",))
    return occ.groupBy(F.col("rating").cast("int").alias("rating"), "word").agg(F.count(F.lit(1)).alias("n"))


def approx_top_words(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words across all texts, with their counts.

    Counts are exact; only the final top-k (a bounded ordered take) reaches a
    single task.
    """
    occ = word_occurrences(reviews.filter(F.col("reviewText").isNotNull()))
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("word").asc()).limit(k)
