"""Declared schemas of the review tables.

Declaring the schema up front avoids an inference pass over the input and
keeps every job's output types stable whatever the data holds.
"""

from __future__ import annotations

from pyspark.sql import types as T

STYLE = T.StructType([
    T.StructField("size", T.StringType()),
    T.StructField("color", T.StringType()),
    T.StructField("format", T.StringType()),
])

# Review fields shared by the stored feed and the landing JSON objects.
_REVIEW_FIELDS = [
    T.StructField("asin", T.StringType()),
    T.StructField("reviewerID", T.StringType()),
    T.StructField("reviewerName", T.StringType()),
    T.StructField("overall", T.StringType()),
    T.StructField("reviewText", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("unixReviewTime", T.LongType()),
    T.StructField("reviewTime", T.StringType()),
    T.StructField("verified", T.BooleanType()),
    T.StructField("vote", T.StringType()),
    T.StructField("style", STYLE),
    T.StructField("image", T.ArrayType(T.StringType())),
]

REVIEWS = T.StructType(_REVIEW_FIELDS + [
    T.StructField("category", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
LINE_REVIEW_COLUMNS = [f.name for f in _REVIEW_FIELDS]

PRODUCTS = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("listed_at", T.TimestampType()),
])

REVIEW_LINES = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

QUARANTINED_LINES = T.StructType([
    T.StructField("batch_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])

UPDATE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
    T.StructField("filter_column", T.StringType()),
    T.StructField("filter_value", T.StringType()),
    T.StructField("update_column", T.StringType()),
    T.StructField("update_value", T.StringType()),
])

AUDIT = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_desc", T.ArrayType(T.StringType())),
    T.StructField("isTransformed", T.IntegerType()),
    T.StructField("inserted_time", T.TimestampType()),
])
AUDIT_COLUMNS = [f.name for f in AUDIT.fields]
