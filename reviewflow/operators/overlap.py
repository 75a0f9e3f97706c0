"""Pairs that have at least two things in common: products with shared reviewers, reviewers who meet on products.

Comparing all pairs behind one common thing would take the square of its
popularity.  But of two things in common, one is less popular than the other.
So every member's most popular thing can stay out when pairs are looked for,
and is only looked up for the pairs that were found.  Of two members' most
popular things one is enough: who had the more popular one as well would have
it as their own.  A thing that is still
common is dealt out in blocks, so that no task gets all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.plans.storage import stored

#: Rows behind one thing that are compared within one task at most.
BLOCK = 512
MONTH = 30 * 86400


def _near(one: str, other: str, band: int | None) -> Column:
    return F.lit(True) if band is None else F.abs(F.col(one) - F.col(other)) <= band


def _met(links: DataFrame, band: int | None) -> DataFrame:
    """``(a, b, thing, top)`` with ``a < b`` for members that share the thing, at most ``band`` apart in time.

    ``top`` is the smaller of both members' own.
    """
    bucket = F.lit(0) if band is None else F.floor(F.col("at") / band)
    around = (0,) if band is None else (-1, 0, 1)
    left = links.withColumn("bucket", bucket)
    # How many blocks a crowded thing needs; others have one.
    blocks = (left.groupBy("thing", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
              .select("thing", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    own = lambda c: F.pmod(F.xxhash64(c), F.col("blocks"))
    split = lambda rows: rows.join(blocks, ["thing", "bucket"], "left").fillna(1, ["blocks"])
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)
    ones = (split(left).select("thing", "bucket", F.col("member").alias("a"), F.col("at").alias("at_a"), F.col("top").alias("top_a"), own("member").alias("i"), F.explode(every).alias("j")))
    right = links.withColumn("bucket", F.explode(F.array(*[bucket + k for k in around])))
    others = (split(right).select("thing", "bucket", F.col("member").alias("b"), F.col("at").alias("at_b"), F.col("top").alias("top_b"), own("member").alias("j"), F.explode(every).alias("i")))
    return (ones.join(others, ["thing", "bucket", "i", "j"]).where((F.col("a") < F.col("b")) & _near("at_a", "at_b", band))
            .select("a", "b", "thing", F.least("top_a", "top_b")["thing"].alias("top")))


def pairs_with_two_in_common(links: DataFrame, band: int | None = None) -> DataFrame:
    """``(a, b, shared)`` for members ``a < b`` of ``links(member, thing, at)`` that share two things or more.

    With ``band``, they share a thing only if they have it at times ``at`` that
    lie no further apart; otherwise ``at`` plays no part.  Repeated links count
    once.  Rows with a null member or thing take no part.
    """
    links = links if band is not None else links.withColumn("at", F.lit(0))
    links = stored(links.where("member IS NOT NULL AND thing IS NOT NULL AND at IS NOT NULL").select("member", "thing", "at").distinct(), "links")
    popular = links.groupBy("thing").agg(F.count(F.lit(1)).alias("n"))
    most = links.join(popular, "thing").groupBy("member").agg(F.max(F.struct("n", "thing")).alias("top"))
    rest = stored(links.join(most, "member").where("thing <> top.thing"), "less-popular")
    # Dealt out by pair first, so that repeated meetings and the count need no further shuffle.
    met = _met(rest, band).repartition("a", "b").distinct()
    pairs = stored(met.groupBy("a", "b", "top").agg(F.count(F.lit(1)).alias("shared")), "pairs")
    mine, yours = (links.select(F.col("member").alias(c), F.col("thing").alias("top"), F.col("at").alias(f"at_{c}")) for c in ("a", "b"))
    more = pairs.join(mine, ["a", "top"]).join(yours, ["b", "top"]).where(_near("at_a", "at_b", band))
    several = pairs.where("shared >= 2").select("a", "b", "shared").union(more.select("a", "b", F.col("shared") + 1))
    return several.groupBy("a", "b").agg(F.max("shared").alias("shared"))


def _named(reviews: DataFrame) -> DataFrame:
    return reviews.where("asin <> '' AND reviewerID <> ''")


def similar_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products whose reviewers overlap most with its own.

    ``similarity`` is the share of common reviewers among those of either
    product; pairs with fewer than two don't count.  Ties go to the smaller
    ``similar_asin``.
    """
    links = _named(reviews).select(F.col("asin").alias("member"), F.col("reviewerID").alias("thing"))
    sizes = stored(links.distinct().groupBy("member").agg(F.count(F.lit(1)).alias("n")), "reviewers")
    pairs = pairs_with_two_in_common(links)
    size = lambda c: sizes.select(F.col("member").alias(c), F.col("n").alias(f"n_{c}"))
    rated = stored(pairs.join(size("a"), "a").join(size("b"), "b")
                   .select("a", "b", "shared", (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("similarity")), "similar")
    both = rated.select(F.col("a").alias("asin"), F.col("b").alias("similar_asin"), "shared", "similarity").union(rated.select("b", "a", "shared", "similarity"))
    rank = F.row_number().over(Window.partitionBy("asin").orderBy(F.desc("similarity"), "similar_asin"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("asin", "rank", "similar_asin", "shared", "similarity")


def coordinated_reviewers(reviews: DataFrame, band: int = MONTH) -> DataFrame:
    """Pairs of reviewers who reviewed at least two products within ``band`` seconds of each other."""
    links = _named(reviews).select(F.col("reviewerID").alias("member"), F.col("asin").alias("thing"), F.col("unixReviewTime").alias("at"))
    return pairs_with_two_in_common(links, band).select(F.col("a").alias("reviewer_a"), F.col("b").alias("reviewer_b"), F.col("shared").alias("products"))
