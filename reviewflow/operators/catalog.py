"""Reports that combine the review feed with the product catalog.

Reviews are always aggregated to one row per product *before* they meet the
catalog, so the join sees at most one row per key on each side: a product that
holds a third of all reviews is one row by then, and the join cannot skew.
Join strategy is left to the planner; with adaptive execution on, a catalog
that proves small at run time is broadcast, a large one is sort-merge joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.ratings import half_up_ratio, stddev_from_moments, sum_of_squares
from reviewflow.operators import anomalies


def _per_product(rated: DataFrame, rating: str = "rating") -> DataFrame:
    r = F.col(rating).cast("long")
    return (rated.filter(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count(r).alias("n"),
                 F.sum(r).alias("s1"), sum_of_squares(r).alias("s2")))


def product_stats_with_catalog(rated: DataFrame, products: DataFrame, rating: str = "rating") -> DataFrame:
    """Every catalog product with its review count, rounded mean and deviation."""
    p = _per_product(rated, rating)
    j = products.join(p, "asin", "left")
    return j.select("asin", "title", "brand", "category", "price",
                    F.coalesce(F.col("reviews"), F.lit(0)).cast("long").alias("reviews"),
                    half_up_ratio(F.col("s1"), F.col("n")).alias("Average_ratings"),
                    stddev_from_moments(F.col("n"), F.col("s1"), F.col("s2")).alias("standard_dev"))


def orphan_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed products absent from the catalog, with their review counts."""
    counts = reviews.filter(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    return counts.join(products.select("asin"), "asin", "left_anti")


def unreviewed_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog products that no review names."""
    named = reviews.filter(F.col("asin").isNotNull()).select("asin").distinct()
    return products.join(named, "asin", "left_anti").select("asin", "title", "category")


def brand_key(brand) -> F.Column:
    """Brand spelling folded for grouping: upper case, outer white space removed."""
    return F.upper(F.regexp_replace(brand, r"^\s+|\s+$", ""))


def brand_rating_stats(rated: DataFrame, products: DataFrame, rating: str = "rating") -> DataFrame:
    """Reviewed catalog products, joined review rows and mean rating per folded brand.

    Review rows without a catalog match are left out, so a brand appears only
    when at least one of its products has a review.
    """
    p = _per_product(rated, rating)
    j = products.select("asin", brand_key(F.col("brand")).alias("brand_key")).join(p, "asin", "inner")
    return (j.groupBy("brand_key")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("reviews").cast("long").alias("reviews"),
                 F.sum("s1").alias("s1"), F.sum("n").alias("n"))
            .select("brand_key", "products", "reviews",
                    half_up_ratio(F.col("s1"), F.col("n")).alias("Average_ratings")))


def top_products_per_category(reviews: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed catalog products of each category.

    Ranking is a window partitioned by category over the per-product counts,
    i.e. over the catalog size, not the review volume.
    """
    counts = reviews.filter(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    j = products.select("asin", "category").join(counts, "asin", "left") \
        .withColumn("reviews", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    w = Window.partitionBy("category").orderBy(F.col("reviews").desc(), F.col("asin").asc())
    return (j.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int"), "asin", "reviews"))


def anomalies_with_catalog(stats: DataFrame, products: DataFrame) -> DataFrame:
    """Both rules' findings, with catalog title, brand, category and price."""
    f = anomalies.findings(stats)
    p = products.select("asin", "title", "brand", "category", "price")
    return f.join(p, "asin", "left").select("rule", "asin", "metric", "title", "brand", "category", "price")
