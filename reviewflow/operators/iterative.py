"""Iterative jobs over the reviewer-product graph.

The bias estimates first compress the review rows to one row per (product,
reviewer) pair, then alternate between the two sides with a join and an
aggregate per half-round.  Per-side state is one row per product or reviewer.  Lineage is
cut every round with a reliable checkpoint in the shared checkpoint folder, so
a lost executor recomputes at most one round and plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.session import checkpoint_root


def _valid_pairs(rated: DataFrame, rating: str = "rating") -> DataFrame:
    ok = (F.col(rating).between(1, 5) & (F.coalesce(F.col("asin"), F.lit("")) != "")
          & (F.coalesce(F.col("reviewerID"), F.lit("")) != ""))
    return (rated.filter(ok).groupBy("asin", "reviewerID")
            .agg(F.count(F.lit(1)).alias("c"), F.sum(F.col(rating).cast("double")).alias("sr")))


def _bias_half_round(pairs: DataFrame, key: str, other: DataFrame | None, other_key: str, mu: float,
                     reg: float) -> DataFrame:
    """One side's biases from the other side's: ``(key, n, s, b)``.

    ``n`` and ``s`` are the side's row count and rating sum, taken in the same
    aggregate (every pair joins its other-side bias), so no count table is
    joined back.  ``other=None`` means every other-side bias is zero.
    """
    joined = pairs if other is None else pairs.join(other.select(other_key, F.col("b").alias("_ob")), other_key)
    offset = F.lit(mu) if other is None else F.lit(mu) + F.col("_ob")
    return (joined.groupBy(key)
            .agg(F.sum("c").alias("n"), F.sum("sr").alias("s"), F.sum(F.col("sr") - F.col("c") * offset).alias("r"))
            .select(key, "n", "s", (F.col("r") / (F.lit(reg) + F.col("n"))).alias("b")))


def reviewer_bias_adjusted_ratings(rated: DataFrame, rounds: int = 10, reg: float = 10.0,
                                   rating: str = "rating") -> DataFrame:
    """Product ratings corrected for reviewer harshness by alternating bias estimates.

    ``mu`` is the global mean.  Starting from zero reviewer biases, each round
    sets every product bias to the regularised mean residual of its rows, then
    every reviewer bias likewise from the product biases.  Sums over a pair's
    rows are ``sr - c * (mu + other_bias)``, so the rows are never revisited.
    Each half-round is one shuffle join of the pairs with the other side's
    biases (adaptive execution splits a hot product's or reviewer's partition)
    and one aggregate with map-side partial sums.
    """
    spark = rated.sparkSession
    checkpoint_root(spark)
    pairs = _valid_pairs(rated, rating).checkpoint()
    tot = pairs.agg(F.sum("sr").alias("s"), F.sum("c").alias("n")).first()
    mu = float(tot["s"] / tot["n"]) if tot["n"] else 0.0
    b_u = None
    b_i = None
    for _ in range(rounds):
        b_i = _bias_half_round(pairs, "asin", b_u, "reviewerID", mu, reg).checkpoint()
        b_u = _bias_half_round(pairs, "reviewerID", b_i, "asin", mu, reg).select("reviewerID", "b").checkpoint()
    return b_i.select("asin", F.col("n").cast("long").alias("reviews"), (F.col("s") / F.col("n")).alias("raw_mean"),
                      (mu + F.col("b")).alias("adjusted"))


def reviewer_product_components(reviews: DataFrame) -> DataFrame:
    """Connected components of the bipartite product-reviewer graph.

    ``component`` is the smallest product key in a product's component;
    ``products`` and ``reviewers`` are how many belong to it.
    """
    ok = (F.coalesce(F.col("asin"), F.lit("")) != "") & (F.coalesce(F.col("reviewerID"), F.lit("")) != "")
    # Marked so that no key is both, and products come before reviewers.
    links = reviews.filter(ok).select(F.concat(F.lit("p"), "asin").alias("a"), F.concat(F.lit("r"), "reviewerID").alias("b"))
    groups = linked_groups(links)
    product = F.col("node").startswith("p")
    sizes = groups.groupBy("group").agg(F.count_if(product).alias("products"), F.count_if(~product).alias("reviewers"))
    key = lambda c: F.substring(c, 2, 2 ** 31 - 1)
    return groups.filter(product).join(sizes, "group").select(key("node").alias("asin"), key("group").alias("component"), "products", "reviewers")


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected groups of the undirected links ``(a, b)``: ``node`` and ``group``, the group's smallest node.

    Every round takes the smallest label among a node's neighbours and then
    that label's own label, so long chains shorten by more than one step.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("group")).checkpoint()
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near")))
        onward = labels.select(F.col("node").alias("near_or_own"), F.col("group").alias("onward"))
        closer = (labels.join(near, "node").withColumn("near_or_own", F.least("group", "near"))
                  .join(onward, "near_or_own")
                  .select("node", F.least("near_or_own", "onward").alias("group"), F.col("group").alias("old"))
                  .checkpoint())
        labels = closer.select("node", "group")
        if closer.filter(F.col("group") != F.col("old")).isEmpty():
            return labels
