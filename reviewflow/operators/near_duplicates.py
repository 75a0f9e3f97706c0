"""Clusters of reviews whose texts are copies or near-copies of each other.

1. Texts are normalised (cleaned, lower-cased, white space folded).  Exact
   copies, however short, are one text from here on.
2. A text's features are its five-word shingles, hashed.  Two similar texts
   share nearly all of them, so at least one of the few rarest of each.  Texts
   with the same rare shingle share a bucket; no similar pair is missed, and
   phrases that many reviews use bring no texts together.
3. In each bucket a few texts of different clusters, the pivots, are compared
   by exact Jaccard similarity with all others and then leave.  Jaccard distance
   keeps to the triangle inequality: texts whose distances to one pivot differ
   by more than the allowed distance can't be similar.  Where such a gap runs
   through a bucket, it is split there, so two large families part without
   being compared text by text.  Buckets with a single cluster are done.
4. Linked texts form clusters, and every review gets its text's cluster.

Each round has four times as many pivots as the one before, so the number of
rounds grows with the logarithm of a bucket's size at worst.

A text has far more shingles than its size in the files suggests.  Joins are
therefore told to sort and merge, or Spark takes these tables for small ones and
sends them whole through the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.text import text_key
from reviewflow.operators.iterative import linked_groups
from reviewflow.session import checkpoint_root

#: Steps in which distances from 0 to 1 are told apart when buckets are split.
STEPS = 40
REVIEW = ["asin", "reviewerID", "unixReviewTime"]


def _buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """``(doc, bucket)``: texts with similarity >= ``threshold`` share a bucket or more."""
    each = texts.select("doc", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    ranked = (each.join(shared.hint("merge"), "shingle").groupBy("doc", "size")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("common")))
    # A similar text lacks fewer than this many; those that no other text has are the rarest, and count first.
    needed = F.ceil(F.col("size") * threshold - 1e-9)
    rare = (F.size("common") - needed + 1).cast("int")
    return (ranked.filter(rare > 0).select("doc", F.explode(F.slice("common", F.lit(1), rare)).alias("c"))
            .select("doc", F.col("c.shingle").alias("bucket")))


def _split(sides: DataFrame, compared: DataFrame, threshold: float) -> DataFrame:
    """The texts left in each bucket, split where distances to a pivot leave a gap that no similar pair spans."""
    step = F.floor((1 - F.col("common") / F.col("union")) * STEPS).cast("int")
    placed = sides.join(compared.select("a", "b", step.alias("step")).hint("merge"), ["a", "b"]).withColumn("bit", F.expr("shiftleft(1L, step)"))
    seen = placed.groupBy("bucket", "a").agg(F.bit_or("bit").alias("seen"))
    reach = math.ceil((1 - threshold) * STEPS) + 1
    followed = reduce(lambda x, y: x.bitwiseOR(y), [F.shiftright("seen", i) for i in range(1, reach + 1)])
    ends = F.col("seen").bitwiseAND(F.bitwise_not(followed))
    part = F.bit_count(ends.bitwiseAND(F.col("bit") - 1))
    return (placed.filter("not pivot").join(seen.hint("merge"), ["bucket", "a"])
            .groupBy("bucket", "b").agg(F.bit_xor(F.xxhash64("a", part)).alias("parts"))
            .select(F.col("b").alias("doc"), F.xxhash64("bucket", "parts").alias("bucket")))


def _links(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of texts with Jaccard similarity >= ``threshold``, enough to link each cluster."""
    members = _buckets(texts, threshold).checkpoint()
    found = texts.sparkSession.createDataFrame([], "a long, b long")
    groups, pivots = None, 1
    while True:
        placed = members.withColumn("group", F.col("doc"))
        if groups is not None:
            placed = members.join(groups.withColumnRenamed("node", "doc").hint("merge"), "doc", "left").withColumn("group", F.coalesce("group", "doc"))
        clusters = placed.groupBy("bucket", "group").agg(F.min("doc").alias("a"), F.count(F.lit(1)).alias("n"))
        several = clusters.groupBy("bucket").agg(F.count(F.lit(1)).alias("clusters")).filter("clusters > 1").select("bucket")
        largest = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("n"), "a"))
        chosen = (clusters.join(several.hint("merge"), "bucket", "left_semi").withColumn("place", largest).filter(F.col("place") <= pivots)
                  .select("bucket", "a").checkpoint())
        if chosen.isEmpty():
            return found
        own = chosen.select("bucket", F.col("a").alias("doc"), F.lit(True).alias("pivot"))
        sides = (members.join(own.hint("merge"), ["bucket", "doc"], "left").fillna(False, ["pivot"]).withColumnRenamed("doc", "b")
                 .join(chosen.hint("merge"), "bucket").filter("a <> b"))
        common = F.size(F.array_intersect("x", "y"))
        compared = (sides.select("a", "b").distinct()
                    .join(texts.select(F.col("doc").alias("a"), F.col("shingles").alias("x")).hint("merge"), "a")
                    .join(texts.select(F.col("doc").alias("b"), F.col("shingles").alias("y")).hint("merge"), "b")
                    .select("a", "b", common.alias("common"), (F.size("x") + F.size("y") - common).alias("union")).checkpoint())
        found = found.unionByName(compared.filter(F.col("common") >= threshold * F.col("union")).select("a", "b"))
        groups = linked_groups(found)
        members = _split(sides, compared, threshold).checkpoint()
        pivots *= 4


def near_duplicate_reviews(reviews: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """Reviews that share their text, or nearly, with another review.

    One row per review and distinct text: its key, ``text_id`` (equal for
    exact copies), ``cluster_id`` (equal for near-copies too, directly or
    through others) and ``cluster_reviews``, the reviews in that cluster.
    Repeated deliveries of one review count once.  Reviews without a text
    take no part.
    """
    checkpoint_root(reviews.sparkSession)
    keyed = (reviews.select(text_key("reviewText").alias("k"), *REVIEW).filter(F.col("k") != "")
             .select(F.xxhash64("k").alias("text_id"), "k", *REVIEW))
    split = keyed.select("text_id", "k").dropDuplicates(["text_id"]).select(
        F.col("text_id").alias("doc"), F.split("k", " ").alias("w"))
    grams = NGram(n=words, inputCol="w", outputCol="g").transform(split)
    # Read in every round of comparisons, so computed once.
    texts = grams.filter(F.size("g") > 0).select("doc", F.array_distinct(F.transform(
        "g", lambda g: F.xxhash64(g))).alias("shingles")).checkpoint()
    groups = linked_groups(_links(texts, threshold)).select(F.col("node").alias("text_id"), "group")
    placed = (keyed.drop("k").distinct().join(groups.hint("merge"), "text_id", "left")
              .select(*REVIEW, "text_id", F.coalesce("group", "text_id").alias("cluster_id")))
    sizes = placed.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_reviews")).filter("cluster_reviews > 1")
    return placed.join(sizes.hint("merge"), "cluster_id").select(*REVIEW, "text_id", "cluster_id", "cluster_reviews")
