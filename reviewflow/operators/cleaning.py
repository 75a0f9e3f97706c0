"""Cleaning of review rows: rating cast, name and text normalisation.

All three rules are narrow projections; Catalyst collapses them into one
``Project`` inside the scan's code-generated stage, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.functions.ratings import cast_rating
from reviewflow.functions.text import normalize_name, strip_text


def clean_reviews(df: DataFrame, rating: str = "overall", name: str = "reviewerName",
                  text: str = "reviewText") -> DataFrame:
    """Apply the three cleaning rules in place; every other column passes through.

    The rating becomes an INT (see ``cast_rating``), the reviewer name is
    lower-cased and stripped, the review text is stripped with case kept.
    Cleaning is idempotent: cleaning the output again changes nothing.
    """
    replaced = {
        rating: cast_rating(F.col(rating)),
        name: normalize_name(F.col(name)),
        text: strip_text(F.col(text)),
    }
    return df.select(*[replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns])


def rating_lookup(df: DataFrame, rating: str = "overall") -> DataFrame:
    """Each distinct delivered rating value with its cleaned INT rating."""
    return df.select(rating).distinct().select(rating, cast_rating(F.col(rating)).alias("rating"))


def name_lookup(df: DataFrame, name: str = "reviewerName") -> DataFrame:
    """Each distinct display name with its normalised form."""
    return df.select(name).distinct().select(name, normalize_name(F.col(name)).alias("name_clean"))


def text_lookup(df: DataFrame, text: str = "reviewText") -> DataFrame:
    """Each distinct review text with its stripped form."""
    return df.select(text).distinct().select(text, strip_text(F.col(text)).alias("text_clean"))
