"""Repeated rows, repeated review keys, copied texts and name conflicts.

"Keep the best version per key" is written as a ``max`` of an ordering struct
per key instead of a window with ``row_number``: the aggregate is computed
partially in every map task, so each task ships one row per key and a key
with millions of versions never lands in one task.  Spark orders structs field
by field with NULL lowest, which is exactly the tie-break order wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.text import normalize_name, text_key, trim_ascii

REVIEW_KEY = ["asin", "reviewerID", "unixReviewTime"]
TIE_BREAK = ["overall", "reviewText", "reviewerName", "summary"]


def exact_duplicate_rows(reviews: DataFrame) -> DataFrame:
    """Every distinct row that occurs at least twice, with its number of copies.

    Grouping on all columns treats NULL as equal to NULL and compares structs
    and arrays by value.
    """
    cols = reviews.columns
    return (reviews.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def _latest_per_key(df: DataFrame, order_first: str, newest: bool, key=REVIEW_KEY,
                    tie_break=TIE_BREAK) -> DataFrame:
    cols = df.columns
    rest = [c for c in cols if c not in key and c != order_first and c not in tie_break]
    lead = F.col(order_first) if newest else F.negative(F.unix_micros(F.col(order_first)))
    ordering = F.struct(lead.alias("_o"), *[F.col(c) for c in tie_break], *[F.col(c) for c in rest],
                        F.col(order_first).alias("_t"))
    best = df.groupBy(*key).agg(F.max(ordering).alias("_b"))
    return best.select(*[F.col(c) if c in key else
                         (F.col("_b._t").alias(c) if c == order_first else F.col(f"_b.{c}").alias(c))
                         for c in cols])


def latest_per_key(df: DataFrame, ts: str = "ingested_at", key=REVIEW_KEY) -> DataFrame:
    """One row per review key: the greatest ``ts``, ties broken by the text columns.

    Rows equal in all columns collapse into one.  Running it on its own output
    returns the same rows.
    """
    return _latest_per_key(df, ts, newest=True, key=key)


def earliest_per_key(df: DataFrame, ts: str = "ingested_at", key=REVIEW_KEY) -> DataFrame:
    """One row per review key: the smallest ``ts``, ties broken by the text columns."""
    return _latest_per_key(df, ts, newest=False, key=key)


def text_digest(key: Column | str) -> Column:
    """SHA-256 of a comparison key, as 32 bytes: stands for the text where only equality matters."""
    return F.unhex(F.sha2(key, 256))


def copied_review_texts(reviews: DataFrame, min_chars: int = 20, digests: bool = False) -> DataFrame:
    """Normalised texts of at least ``min_chars`` characters posted by several reviewers.

    With ``digests``, each text's ``text_digest`` is returned in its place, so
    that no text is moved between tasks.
    """
    base = (reviews.filter(F.coalesce(F.col("reviewerID"), F.lit("")) != "")
            .select(text_key(F.col("reviewText")).alias("text_key"), "reviewerID"))
    shown, length = "text_key", F.length("text_key")
    if digests:
        base = base.select(text_digest("text_key").alias("text_digest"), length.alias("_chars"), "reviewerID")
        shown, length = "text_digest", F.col("_chars")
    # The length test is an aggregate so it is evaluated on the computed key,
    # not pushed below the projection where the key would be computed twice.
    return (base.groupBy(shown)
            .agg(F.count_distinct("reviewerID").alias("reviewers"), F.count(F.lit(1)).alias("rows"),
                 F.max(length).alias("_len"))
            .filter((F.col("reviewers") >= 2) & (F.col("_len") >= min_chars))
            .drop("_len"))


def reviewer_name_conflicts(reviews: DataFrame) -> DataFrame:
    """Reviewer ids seen under two or more distinct normalised display names.

    Names are deduplicated per reviewer first (one shuffle on the pair), so the
    per-reviewer list holds distinct names only, never one entry per review.
    """
    names = (reviews.filter(F.coalesce(F.col("reviewerID"), F.lit("")) != "")
             .select("reviewerID", trim_ascii(normalize_name(F.col("reviewerName"))).alias("name"))
             .filter(F.coalesce(F.col("name"), F.lit("")) != "")
             .distinct())
    return (names.groupBy("reviewerID").agg(F.array_sort(F.collect_list("name")).alias("names"))
            .withColumn("n_names", F.size("names"))
            .filter(F.col("n_names") >= 2))
