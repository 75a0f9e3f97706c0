"""Read-only reports over the review tables kept under one root folder.

Each function takes a session and the folder holding the tables
(``reviews``, ``products``, ``review_lines``, ``update_requests``) and returns
a lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.operators import anomalies, approx, catalog, cleaning, duplicates, iterative
from reviewflow.operators import moderation, overlap, profile, ranking, sampling, summaries, trends, validation
from reviewflow.plans import feed_care
from reviewflow.sources import landing, tables


def _rated(spark: SparkSession, root: str) -> DataFrame:
    return summaries.with_rating(tables.reviews(spark, root))


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return validation.clean_and_validate(tables.reviews(spark, root), cleaning.clean_reviews)


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.product_rating_stats(_rated(spark, root))


# Cleaning rules, shown once per distinct input value.

def cast_rating(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct delivered rating text with its INT rating."""
    return cleaning.rating_lookup(tables.reviews(spark, root))


def normalize_reviewer_name(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct reviewer name with its normalised form."""
    return cleaning.name_lookup(tables.reviews(spark, root))


def strip_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct review text with its stripped form."""
    return cleaning.text_lookup(tables.reviews(spark, root))


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review row with the three cleaning rules applied."""
    return cleaning.clean_reviews(tables.reviews(spark, root))


# Validation.

def validate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows with their ordered error list and status."""
    return _validated(spark, root)


def accepted_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows that pass every check."""
    return validation.accepted(_validated(spark, root))


def rejected_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows that fail a check, with their errors."""
    return validation.rejected(_validated(spark, root))


def validation_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each check."""
    return validation.error_counts(_validated(spark, root))


def daily_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, accepted, rejected, failures per check."""
    return validation.daily_report(_validated(spark, root))


# Rating summaries.

def product_reviewer_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.product_reviewer_summary(_rated(spark, root))


def product_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root)


def product_rating_range(spark: SparkSession, root: str) -> DataFrame:
    return summaries.product_rating_range(_rated(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return summaries.rating_histogram(_rated(spark, root))


def reviewer_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.reviewer_rating_stats(_rated(spark, root))


def category_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.category_rating_stats(_rated(spark, root))


def monthly_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    return summaries.monthly_product_ratings(_rated(spark, root))


def running_product_mean(spark: SparkSession, root: str) -> DataFrame:
    return ranking.running_product_mean(_rated(spark, root))


def style_variant_stats(spark: SparkSession, root: str) -> DataFrame:
    return summaries.style_variant_stats(_rated(spark, root))


def image_review_share(spark: SparkSession, root: str) -> DataFrame:
    return summaries.image_review_share(tables.reviews(spark, root))


def verified_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    return summaries.verified_rating_gap(_rated(spark, root))


def text_length_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return summaries.text_length_by_rating(_rated(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return summaries.late_arrivals(tables.reviews(spark, root))


def uniform_raters(spark: SparkSession, root: str) -> DataFrame:
    return summaries.uniform_raters(_rated(spark, root))


def reviewer_daily_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers with three or more reviews on one UTC day."""
    return summaries.reviewer_daily_bursts(tables.reviews(spark, root))


def top_helpful_reviews(spark: SparkSession, root: str) -> DataFrame:
    return ranking.top_helpful_reviews(tables.reviews(spark, root))


# Anomaly monitoring.

def mean_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.mean_anomalies(_stats(spark, root))


def stddev_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.stddev_anomalies(_stats(spark, root))


def alert_gate(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.alert_gate(_stats(spark, root))


def alert_report(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.alert_report(_stats(spark, root))


# Catalog reports.

def product_stats_with_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.product_stats_with_catalog(_rated(spark, root), tables.products(spark, root))


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    return catalog.orphan_reviews(tables.reviews(spark, root), tables.products(spark, root))


def unreviewed_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.unreviewed_products(tables.reviews(spark, root), tables.products(spark, root))


def brand_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return catalog.brand_rating_stats(_rated(spark, root), tables.products(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return catalog.top_products_per_category(tables.reviews(spark, root), tables.products(spark, root))


def anomalies_with_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.anomalies_with_catalog(_stats(spark, root), tables.products(spark, root))


# Data quality and duplicates.

def column_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_quality_profile(tables.reviews(spark, root))


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.exact_duplicate_rows(tables.reviews(spark, root))


def copied_review_texts(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.copied_review_texts(tables.reviews(spark, root))


def reviewer_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.reviewer_name_conflicts(tables.reviews(spark, root))


# Text and sketches.

def word_counts_by_rating(spark: SparkSession, root: str) -> DataFrame:
    return approx.word_counts_by_rating(summaries.with_rating(tables.reviews(spark, root)))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_words(tables.reviews(spark, root))


def approx_distinct_reviewers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_reviewers(tables.reviews(spark, root))


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_text_length_quantiles(tables.reviews(spark, root))


def sampled_reviews_by_product(spark: SparkSession, root: str) -> DataFrame:
    return sampling.stratified_sample(tables.reviews(spark, root), "asin", 0.01)


# Changes over time, and profiles that compare parts of one product's or reviewer's rows.

def product_rating_drift(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a product's mean rating left its earlier mean by a star or more."""
    return trends.product_rating_drift(_rated(spark, root))


def verified_share_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Share of verified purchases per product, and their rating gap."""
    return trends.verified_share_by_product(_rated(spark, root))


def reviewer_category_spread(spark: SparkSession, root: str) -> DataFrame:
    """How widely each reviewer's reviews spread over the categories."""
    return trends.reviewer_category_spread(tables.reviews(spark, root))


def load_audit_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per load day and validation message."""
    return trends.load_audit_trend(tables.audit_log(spark, root))


# Graph and iterative estimates.

def reviewer_bias_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    return iterative.reviewer_bias_adjusted_ratings(_rated(spark, root))


def reviewer_product_components(spark: SparkSession, root: str) -> DataFrame:
    return iterative.reviewer_product_components(tables.reviews(spark, root))


# Landing lines.

def merge_category_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Parsed lines of all six feeds, tagged with their category."""
    return landing.merge_category_feeds(tables.review_lines(spark, root))


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: lines, unparsable lines, parsed, accepted and rejected reviews."""
    from reviewflow.plans.incremental import line_verdicts

    v = line_verdicts(tables.review_lines(spark, root))
    return (v.groupBy("batch_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(~F.col("_ok")).alias("malformed"),
                 F.count_if(F.col("_ok")).alias("parsed"),
                 F.count_if(F.col("_ok") & F.col("status")).alias("accepted"),
                 F.count_if(F.col("_ok") & ~F.col("status")).alias("rejected")))


def landing_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field and value type in the landing JSON of each category."""
    return landing.field_profile(tables.review_lines(spark, root))


# Models and similarity.

def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten whose reviewers overlap most with its own."""
    return overlap.similar_products(tables.reviews(spark, root))


def coordinated_reviewers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of reviewers who met on two products or more within 30 days."""
    return overlap.coordinated_reviewers(tables.reviews(spark, root))


def moderation_queue(spark: SparkSession, root: str) -> DataFrame:
    """Reviewers with signs of dishonest reviewing, with the evidence."""
    return moderation.moderation_queue(_rated(spark, root))


def product_complaint_words(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that most set each product's bad reviews apart from its good ones."""
    return moderation.product_complaint_words(_rated(spark, root))


def anomaly_periods(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each product became anomalous and recovered."""
    return moderation.anomaly_periods(_rated(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that repeat an earlier file's content."""
    return feed_care.redelivered_files(tables.review_lines(spark, root))


def rejected_line_samples(spark: SparkSession, root: str) -> DataFrame:
    """All unreadable landing lines, quarantined or new, by what breaks them."""
    return feed_care.rejected_lines(tables.quarantined_lines(spark, root), tables.review_lines(spark, root))


def summary_text_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of each review's text and headline, and whether they disagree."""
    from reviewflow.operators import text_models

    return text_models.summary_text_agreement(_rated(spark, root))


def rating_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Star ratings predicted from text for reviews from 2025 on, trained on older ones."""
    from reviewflow.operators import text_models

    return text_models.rating_from_text(summaries.with_rating(tables.reviews(spark, root)))


def rating_text_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose text reads far more positive or negative than their stars."""
    from reviewflow.operators import text_models

    return text_models.rating_text_mismatch(summaries.with_rating(tables.reviews(spark, root)))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top products per reviewer from the rating matrix, excluding reviewed ones."""
    from reviewflow.operators import recommend

    return recommend.product_recommendations(_rated(spark, root))


def review_outlier_scores(spark: SparkSession, root: str) -> DataFrame:
    """Leave-one-out rating and length z-scores of every review within its product."""
    from reviewflow.operators import outliers

    return outliers.review_outlier_scores(_rated(spark, root))


def near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose text is a copy or near-copy of another's, with their cluster."""
    from reviewflow.operators import near_duplicates

    return near_duplicates.near_duplicate_reviews(tables.reviews(spark, root))
