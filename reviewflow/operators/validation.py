"""Row validation of cleaned reviews, as column expressions over the table.

Each check yields its message or NULL; the verdict is the ordered list of
non-NULL messages.  This is a projection, so validation adds no shuffle and
runs on every executor in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.ratings import cast_rating
from reviewflow.functions.text import has_kept_char
from reviewflow.functions.times import utc_day

# Messages of the three checks, in the order they are listed in a verdict.
RATING_MSG = "overall value out of range"
ID_MSG = "review id is empty"
TEXT_MSG = "review text is empty"
MESSAGES = [RATING_MSG, ID_MSG, TEXT_MSG]


def rating_check(rating: Column, low: int = 1, high: int = 5) -> Column:
    """Message when the cleaned rating is NULL or outside ``[low, high]``."""
    ok = F.coalesce(rating.between(low, high), F.lit(False))
    return F.when(~ok, F.lit(RATING_MSG))


def id_check(reviewer_id: Column) -> Column:
    """Message when the reviewer id is NULL or exactly ''. Spaces pass."""
    return F.when(F.coalesce(reviewer_id, F.lit("")) == "", F.lit(ID_MSG))


def text_check(text: Column) -> Column:
    """Message when the cleaned text is NULL or exactly ''. Spaces pass."""
    return F.when(F.coalesce(text, F.lit("")) == "", F.lit(TEXT_MSG))


def verdict(rating: Column, reviewer_id: Column, text: Column) -> Column:
    """Ordered list of failed checks; empty (never NULL) for a valid row."""
    return F.filter(F.array(rating_check(rating), id_check(reviewer_id), text_check(text)),
                    lambda m: m.isNotNull())


def validate(clean: DataFrame, rating: str = "overall", reviewer_id: str = "reviewerID",
             text: str = "reviewText") -> DataFrame:
    """Cleaned rows plus ``errors`` (array of messages) and ``status`` (no errors)."""
    errors = verdict(F.col(rating), F.col(reviewer_id), F.col(text))
    return clean.withColumn("errors", errors).withColumn("status", F.size("errors") == 0)


def raw_verdict(raw_rating: Column, reviewer_id: Column, raw_text: Column) -> Column:
    """The verdict of a row computed from its *uncleaned* values.

    Gives the same list as :func:`verdict` on the cleaned row: the rating is
    cast the same way, and the cleaned text is empty exactly when the raw
    text holds no kept character, which ``rlike`` answers at the first match
    instead of rewriting the text.  Filters on the verdict therefore stay
    cheap even when Catalyst pushes them below the cleaning projection.
    """
    text_present = F.when(F.coalesce(has_kept_char(raw_text), F.lit(False)), F.lit("x"))
    return verdict(cast_rating(raw_rating), reviewer_id, text_present)


def clean_and_validate(raw: DataFrame, clean, rating: str = "overall", reviewer_id: str = "reviewerID",
                       text: str = "reviewText") -> DataFrame:
    """Clean raw rows with ``clean`` and attach the verdict computed from the raw values."""
    judged = raw.withColumn("errors", raw_verdict(F.col(rating), F.col(reviewer_id), F.col(text)))
    return clean(judged).withColumn("status", F.size("errors") == 0)


def accepted(validated: DataFrame) -> DataFrame:
    """Rows that passed, without the verdict columns."""
    return validated.filter(F.col("status")).drop("errors", "status")


def rejected(validated: DataFrame) -> DataFrame:
    """Rows that failed, with their error lists."""
    return validated.filter(~F.col("status")).drop("status")


def error_counts(validated: DataFrame) -> DataFrame:
    """Rows failing each check; exactly one row per message, 0 when none.

    One pass with conditional counts (partial aggregation on every task, a
    single-row final aggregate), then the three counts are unpivoted.
    """
    counts = validated.agg(*[
        F.count_if(F.array_contains("errors", m)).alias(f"c{i}") for i, m in enumerate(MESSAGES)
    ])
    pairs = F.array(*[F.struct(F.lit(m).alias("message"), F.col(f"c{i}").alias("rows"))
                      for i, m in enumerate(MESSAGES)])
    return counts.select(F.inline(pairs)).select("message", F.col("rows").cast("long"))


def daily_report(validated: DataFrame, ts: str = "ingested_at") -> DataFrame:
    """Per UTC day of arrival: rows, accepted, rejected and failures per check."""
    day = utc_day(ts)
    return (validated.groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if("status").alias("accepted"),
                 F.count_if(~F.col("status")).alias("rejected"),
                 F.count_if(F.array_contains("errors", RATING_MSG)).alias("rating_errors"),
                 F.count_if(F.array_contains("errors", ID_MSG)).alias("id_errors"),
                 F.count_if(F.array_contains("errors", TEXT_MSG)).alias("text_errors")))
