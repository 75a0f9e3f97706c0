"""Storage failures are not taken for missing tables, and extreme values keep their results."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import review, reviews_df
from reviewflow.operators import anomalies, outliers, profile, summaries
from reviewflow.plans import incremental, jobs
from reviewflow.plans.storage import VersionedTable, read_if_present


def test_only_a_missing_path_counts_as_absent(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_if_present(spark, str(tmp_path / "broken"))


def test_an_unreadable_log_stops_a_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(3))
    for part in (tmp_path / "_commits").glob("*.parquet"):
        part.write_bytes(b"damaged for the test")
        part.with_name(f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception):
        table.commit(spark.range(4))


def test_an_unreadable_ledger_loads_nothing_twice(spark, tmp_path, monkeypatch):
    line = '{"asin": "A", "reviewerID": "U", "overall": 5.0, "reviewText": "fine"}'
    lines = spark.createDataFrame([("landing/beauty/2026-01-01/batch-1.json", 1, line)],
                                  "batch_file string, line_no bigint, line string").withColumn("arrived_at", F.current_timestamp())
    state = str(tmp_path / "state")
    before = incremental.incremental_batch_load(spark, lines, state).count()

    def fail(*_, **__):
        raise AnalysisException("the store does not answer")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "read_if_present", fail)
        with pytest.raises(AnalysisException):
            incremental.load_new_files(spark, lines, state)
    assert incremental.incremental_batch_load(spark, lines, state).count() == before == 1


def test_nothing_to_load_gives_an_empty_store(spark, tmp_path):
    lines = spark.createDataFrame([], "batch_file string, line_no bigint, line string, arrived_at timestamp")
    assert incremental.incremental_batch_load(spark, lines, str(tmp_path / "state")).count() == 0
    reviews_df(spark, [review(overall="0")]).write.parquet(str(tmp_path / "reviews.parquet"))
    assert jobs.bulk_review_load(spark, str(tmp_path)).count() == 0


def test_huge_ratings_have_statistics_and_plain_text(spark):
    rows = reviews_df(spark, [review(overall=x) for x in ("2000000000", "2000000000", "1999999997")])
    stats = summaries.product_rating_stats(summaries.with_rating(rows))
    assert stats.first()["standard_dev"] == 1.73
    found = stats.select(F.lit("mean").alias("rule"), "asin", F.lit(25000000.0).alias("metric"))
    assert "25000000.0\n" in anomalies.render(found).first()["text"]


def test_every_review_gets_an_outlier_row(spark):
    rows = reviews_df(spark, [review(overall=x, asin=a) for x in ("5", "1", "abc", "4", "9") for a in ("A", None)])
    scores = outliers.review_outlier_scores(summaries.with_rating(rows))
    assert scores.count() == 10 and scores.where("score IS NOT NULL").count() == 3


def test_profile_counts_microseconds_apart(spark):
    times = spark.sql("SELECT timestamp_micros(c) AS t FROM VALUES (1L), (2L), (2L) AS v(c)")
    assert profile.column_quality_profile(times).first()["distinct_values"] == 2
