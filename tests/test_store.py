"""Stored-table operations: versioned updates, retrieval, merge."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from reviewflow.operators.cleaning import clean_reviews
from reviewflow.plans import store_ops
from reviewflow.plans.storage import VersionedTable
from helpers import review, reviews_df


def _store(spark):
    return clean_reviews(reviews_df(spark, [
        review(asin="A", reviewerName="Kim", verified=True),
        review(asin="B", reviewerName=None, verified=False),
    ]))


def test_update_where_equality_and_null(spark):
    df = _store(spark)
    out = store_ops.update_where(df, "asin", "A", "overall", "9")
    assert sorted((r["asin"], r["overall"]) for r in out.collect()) == [("A", 9), ("B", 5)]
    out = store_ops.update_where(df, "reviewerName", None, "summary", "x")
    assert sorted((r["asin"], r["summary"]) for r in out.collect()) == [("A", "ok"), ("B", "x")]
    out = store_ops.update_where(df, "verified", "false", "verified", "true")
    assert {r["verified"] for r in out.collect()} == {True}


@pytest.mark.parametrize("col,val", [("overall", "five"), ("overall", "5.0"), ("verified", "yes"), ("colour", "red")])
def test_update_where_refuses_values_that_do_not_fit(spark, col, val):
    with pytest.raises(ValueError):
        store_ops.update_where(_store(spark), "asin", "A", col, val)


def test_update_new_column(spark):
    out = store_ops.update_where(_store(spark), "asin", "A", "moderation_flag", "hidden",
                                 new_columns={"moderation_flag": T.StringType()})
    assert sorted((r["asin"], r["moderation_flag"]) for r in out.collect()) == [("A", "hidden"), ("B", None)]


def test_requests_apply_in_order_and_versions_stay_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "store"))
    table.commit(_store(spark))
    t = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    reqs = spark.createDataFrame([
        (2, t, "ops", "asin", "A", "overall", "2"),
        (1, t, "ops", "asin", "A", "overall", "1"),
        (3, t + dt.timedelta(hours=1), "ops", "verified", "true", "overall", "3"),
        (4, t, "ops", "colour", "x", "overall", "1"),
        (5, t, "ops", "asin", "B", "moderation_flag", "ok"),
    ], "request_id long, requested_at timestamp, requested_by string, filter_column string, "
       "filter_value string, update_column string, update_value string")
    new = store_ops.apply_update_requests(spark, table, reqs)
    got = sorted((r["asin"], r["overall"], r["moderation_flag"]) for r in new.collect())
    assert got == [("A", 3, None), ("B", 5, "ok")]
    assert sorted(r["overall"] for r in table.read(1).collect()) == [5, 5]


def test_retrieve_modes(spark):
    df = _store(spark)
    keep = store_ops.retrieve_fields(df, "overall", 1)
    assert keep.columns == ["asin", "reviewerID", "unixReviewTime", "overall"] and keep.count() == 2
    drop = store_ops.retrieve_fields(df, "overall", 0)
    assert "overall" not in drop.columns and drop.count() == 2
    const = store_ops.retrieve_fields(df, "overall", "x")
    assert {r["overall"] for r in const.collect()} == {"x"}


def test_upsert_newer_wins_and_new_keys_insert(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    store = reviews_df(spark, [review(asin="A", reviewText="old", ingested_at=t0)])
    incoming = reviews_df(spark, [review(asin="A", reviewText="new", ingested_at=t0 + dt.timedelta(days=1)),
                                  review(asin="C", reviewText="fresh", ingested_at=t0)])
    incoming = incoming.withColumn("batch_file", incoming.asin).withColumn("line_no", incoming.unixReviewTime)
    out = store_ops.upsert(store, incoming)
    assert sorted((r["asin"], r["reviewText"]) for r in out.collect()) == [("A", "new"), ("C", "fresh")]
