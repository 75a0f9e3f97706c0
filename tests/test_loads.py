"""Bulk and selective loads with the audit log."""

import pytest
from pyspark.sql import functions as F

from reviewflow import schemas
from reviewflow.operators import validation
from reviewflow.operators.cleaning import clean_reviews
from reviewflow.plans import loading
from helpers import review, reviews_df


def _validated(spark, rows):
    return validation.validate(clean_reviews(reviews_df(spark, rows)))


def _rows(spark):
    return [review(asin="A", style=("S", None, None), image=["x"]), review(asin="B", reviewerID="U2"),
            review(asin=None, overall=None, reviewerID=None, reviewText=None)]


def test_bulk_load_appends_valid_and_audits_invalid(spark, tmp_path):
    v = _validated(spark, _rows(spark))
    store, audit = str(tmp_path / "reviews"), str(tmp_path / "audit")
    loading.bulk_load(v, store, audit)
    stored = spark.read.parquet(store)
    assert sorted(r["asin"] for r in stored.collect()) == ["A", "B"]
    assert stored.filter(F.col("asin") == "A").first()["style"]["size"] == "S"
    a = spark.read.parquet(audit).collect()
    assert len(a) == 1 and a[0]["asin"] is None and a[0]["status"] == "error"
    assert a[0]["error_desc"] == validation.MESSAGES and a[0]["isTransformed"] == 0
    loading.bulk_load(v, store, audit)
    assert spark.read.parquet(store).count() == 4 and spark.read.parquet(audit).count() == 2


def test_bulk_load_all_invalid_appends_nothing(spark, tmp_path):
    v = _validated(spark, [review(overall="abc"), review(reviewerID="")])
    store, audit = str(tmp_path / "reviews"), str(tmp_path / "audit")
    loading.bulk_load(v, store, audit)
    assert not (tmp_path / "reviews").exists()
    assert spark.read.parquet(audit).count() == 2


def test_failed_store_write_is_audited_and_raised(spark, tmp_path):
    v = _validated(spark, _rows(spark))
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("a plain file where the store folder should be")
    audit = str(tmp_path / "audit")
    with pytest.raises(Exception):
        loading.bulk_load(v, str(blocker / "reviews"), audit)
    a = spark.read.parquet(audit).collect()
    failure = [r for r in a if r["asin"] == ""]
    assert len(a) == 2 and len(failure) == 1 and len(failure[0]["error_desc"]) == 1


def test_selective_load_audits_every_chosen_row(spark, tmp_path):
    rows = [review(asin="A"), review(asin="A", overall="9"), review(asin="B")]
    v = _validated(spark, rows)
    store, audit = str(tmp_path / "reviews"), str(tmp_path / "audit")
    out = loading.selective_load(v, F.col("asin") == "A", store, audit)
    got = sorted((r["asin"], r["status"], tuple(r["error_desc"])) for r in out.collect())
    assert got == [("A", "Successfully Inserted", ()), ("A", "error", ("overall value out of range",))]
    assert spark.read.parquet(store).count() == 1
    written = spark.read.schema(schemas.AUDIT).parquet(audit)
    assert written.count() == 2 and written.select("inserted_time").distinct().count() == 1


def test_selective_load_absent_key_is_empty(spark, tmp_path):
    v = _validated(spark, [review(asin="A")])
    out = loading.selective_load(v, F.col("asin") == "Z", str(tmp_path / "r"), str(tmp_path / "a"))
    assert out.count() == 0
