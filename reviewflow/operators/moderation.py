"""Reports for people who look after products and reviewers: who to check, what buyers complain about, when alarms began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewflow.functions.ratings import half_up_ratio, stddev_from_moments, sum_of_squares
from reviewflow.functions.text import text_key, words
from reviewflow.functions.times import utc_day
from reviewflow.operators import anomalies, duplicates, overlap, summaries

#: Reviews whose words are counted within one task.
REVIEWS_EACH = 8192


def moderation_queue(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """Reviewers with signs of dishonest reviewing, and the evidence for each.

    The signs are many ratings that are all equal, texts that others posted
    too, and partners met on several products within a month.  Every sign is
    0 where it wasn't found; ``signs`` counts those above 0 and ``reviews`` all
    rows of the reviewer.  The evidence is added up in one aggregate with the
    row counts, so a very active reviewer is merged from partial sums.
    """
    def evidence(rows: DataFrame, reviewer: str, **counts) -> DataFrame:
        names = ("uniform_ratings", "copied_texts", "partners", "reviews")
        return rows.select(F.col(reviewer).alias("reviewerID"), *[F.coalesce(counts.get(n, F.lit(0)), F.lit(0)).cast("long").alias(n) for n in names])

    named = rated.filter("reviewerID <> ''")
    one = F.lit(1)
    texts = named.select("reviewerID", duplicates.text_digest(text_key("reviewText")).alias("text_digest")).distinct()
    copied = texts.join(duplicates.copied_review_texts(rated, digests=True).select("text_digest"), "text_digest", "left_semi")
    pairs = overlap.coordinated_reviewers(rated)
    found = (evidence(summaries.uniform_raters(rated, rating), "reviewerID", uniform_ratings=F.col("ratings"))
             .unionByName(evidence(copied, "reviewerID", copied_texts=one))
             .unionByName(evidence(pairs.select(F.explode(F.array("reviewer_a", "reviewer_b")).alias("r")), "r", partners=one))
             .unionByName(evidence(named, "reviewerID", reviews=one)))
    signs = ["uniform_ratings", "copied_texts", "partners"]
    total = found.groupBy("reviewerID").agg(*[F.sum(c).alias(c) for c in (*signs, "reviews")])
    n = sum(((F.col(c) > 0).cast("int") for c in signs), F.lit(0))
    return total.select("reviewerID", n.alias("signs"), *signs, "reviews").filter("signs > 0")


def product_complaint_words(rated: DataFrame, rating: str = "rating", k: int = 10, min_reviewers: int = 2) -> DataFrame:
    """The ``k`` words that most set each product's bad reviews (1 or 2 stars) apart from its good ones (4 or 5).

    A word's shares are those of the product's bad and of its good reviewers
    who use it; people count, not rows.  Only words with at least
    ``min_reviewers`` bad reviewers and a larger bad share compete, by the
    difference of the shares and then by the word.

    A product's reviews are brought together before they are split into words,
    so rare words are dropped where they are counted.  Only products with too
    many reviews for one task are dealt out by reviewer and added up again.
    """
    r = F.col(rating)
    bad, good = r.isin(1, 2), r.isin(4, 5)
    judged = (rated.filter((bad | good) & F.expr("reviewText IS NOT NULL AND asin <> '' AND reviewerID <> ''"))
              .select("asin", "reviewerID", bad.cast("int").alias("bad"), good.cast("int").alias("good"), "reviewText"))

    def people(rows: DataFrame, *key: str) -> DataFrame:
        own = rows.groupBy(*key, "reviewerID").agg(F.max("bad").alias("bad"), F.max("good").alias("good"))
        return own.groupBy(*key).agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))

    crowded = (judged.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > REVIEWS_EACH)
               .select("asin", F.ceil(F.col("n") / REVIEWS_EACH).alias("blocks")))
    dealt = (judged.join(crowded, "asin", "left").fillna(1, ["blocks"]).withColumn("block", F.pmod(F.xxhash64("reviewerID"), "blocks"))
             .repartition(rated.count() // REVIEWS_EACH + 1, "asin", "block"))
    each = dealt.select("asin", "block", "blocks", "reviewerID", "bad", "good", F.explode(F.array_distinct(words("reviewText"))).alias("word"))
    used = (people(each, "asin", "block", "blocks", "word").filter((F.col("blocks") > 1) | (F.col("bad") >= min_reviewers))
            .groupBy("asin", "word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    everyone = people(judged, "asin").filter(F.col("bad") >= min_reviewers).select("asin", F.col("bad").alias("all_bad"), F.greatest("good", F.lit(1)).alias("all_good"))
    # Shares of one product have the same denominators, so whole numbers tell their order exactly.
    lead = F.col("bad") * F.col("all_good") - F.col("good") * F.col("all_bad")
    rank = F.row_number().over(Window.partitionBy("asin").orderBy(F.desc("lead"), "word"))
    return (used.filter(F.col("bad") >= min_reviewers).join(everyone, "asin").withColumn("lead", lead).filter("lead > 0")
            .withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("asin", "rank", "word", F.col("bad").alias("bad_reviewers"), (F.col("bad") / F.col("all_bad")).alias("bad_share"),
                    (F.col("good") / F.col("all_good")).alias("good_share")))


def anomaly_periods(rated: DataFrame, rating: str = "rating") -> DataFrame:
    """When each rule began to report a product, and when it stopped.

    Both rules judge a product at the end of every UTC day, over all its
    ratings ingested until then; days without new rows keep the last state.
    One row per unbroken period: its first day ``flagged_on``, the first day
    after it ``cleared_on`` (NULL if it lasts), and the product's ``ratings``
    at the end of the first day.  Rows are summed up by product and day
    first, so even the busiest product has one row a day in the windows.
    """
    r = F.col(rating).cast("long")
    daily = rated.groupBy("asin", utc_day("ingested_at").alias("day")).agg(F.count(r).alias("n"), F.sum(r).alias("s1"), sum_of_squares(r).alias("s2"))
    days = Window.partitionBy("asin").orderBy("day")
    so_far = daily.select("asin", "day", *[F.sum(c).over(days.rowsBetween(Window.unboundedPreceding, 0)).alias(c) for c in ("n", "s1", "s2")])
    mean = anomalies.mean_rule(half_up_ratio(F.col("s1"), F.col("n")))
    deviation = anomalies.stddev_rule(stddev_from_moments(F.col("n"), F.col("s1"), F.col("s2")))
    states = so_far.select("asin", "day", "n", F.explode(F.create_map(F.lit("mean"), mean, F.lit("stddev"), deviation)).alias("rule", "flagged"))
    each = Window.partitionBy("rule", "asin").orderBy("day")
    changes = states.withColumn("before", F.lag("flagged", 1, False).over(each)).filter("flagged <> before")
    return (changes.withColumn("cleared_on", F.lead("day").over(each)).filter("flagged")
            .select("rule", "asin", F.col("day").alias("flagged_on"), "cleared_on", F.col("n").alias("ratings")))
