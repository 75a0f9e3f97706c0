"""Streaming jobs resume from their checkpoints and end where the batch jobs end."""

import os

import pytest
from pyspark.sql import functions as F

from compare import same_multiset, spark_rows
from reviewflow import schemas
from reviewflow.operators import duplicates
from reviewflow.plans import reports
from reviewflow.sources import tables
from reviewflow.streaming import jobs as streams


def _split_feed(spark, root, folder, parts=4):
    """Write the review feed as several files in arrival order, as a landing zone receives it."""
    df = tables.reviews(spark, root)
    df.repartitionByRange(parts, "ingested_at").write.parquet(str(folder))
    files = sorted(p for p in folder.glob("*.parquet"))
    for i, p in enumerate(files):
        os.utime(p, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return files


def _stream_of(spark, folder):
    return spark.readStream.schema(schemas.REVIEWS).option("maxFilesPerTrigger", 1).parquet(str(folder))


def test_product_stats_resume_after_restart(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    src = tmp_path / "src"
    files = _split_feed(spark, root, tmp_path / "all")
    src.mkdir()
    # First run sees half of the files; the restart sees the rest.
    for f in files[:2]:
        (src / f.name).write_bytes(f.read_bytes())
    out = str(tmp_path / "out")
    streams.run_product_stats(spark, _stream_of(spark, src), out)
    for f in files[2:]:
        (src / f.name).write_bytes(f.read_bytes())
    got = streams.run_product_stats(spark, _stream_of(spark, src), out)
    ok, why = same_multiset(spark_rows(got), spark_rows(reports.product_rating_stats(spark, root)))
    assert ok, why


def test_dedupe_keeps_earliest_version(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    _split_feed(spark, root, tmp_path / "src")
    got = streams.run_dedupe(spark, _stream_of(spark, tmp_path / "src"), str(tmp_path / "out"))
    want = duplicates.earliest_per_key(tables.reviews(spark, root))
    ok, why = same_multiset(spark_rows(got), spark_rows(want))
    assert ok, why


@pytest.mark.parametrize("newest_first", [False, True])
def test_daily_windows_count_every_row(spark, data_dir, tmp_path, newest_first):
    root = str(data_dir / "sf0.01")
    files = _split_feed(spark, root, tmp_path / "src")
    if newest_first:
        for i, p in enumerate(reversed(files)):
            os.utime(p, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    got = streams.run_daily_window_stats(spark, _stream_of(spark, tmp_path / "src"), str(tmp_path / "out"))
    day = F.date_trunc("day", "ingested_at")
    want = tables.reviews(spark, root).groupBy("category", day.alias("window_start")).count()
    ok, why = same_multiset(spark_rows(got.select("category", "window_start", "reviews")), spark_rows(want))
    assert ok, why


def test_anomaly_alerts_match_batch_findings(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    _split_feed(spark, root, tmp_path / "src")
    got = streams.run_anomaly_alerts(spark, _stream_of(spark, tmp_path / "src"), str(tmp_path / "out"))
    from reviewflow.operators import anomalies

    stats = reports.product_rating_stats(spark, root)
    want = anomalies.findings(stats)
    ok, why = same_multiset(spark_rows(got.drop("fire")), spark_rows(want))
    assert ok, why
    fire = anomalies.alert_gate(stats).first()["fire"]
    assert {r["fire"] for r in got.collect()} <= {fire}
    # One message, with the findings of the batch that raised the alert.
    parts = spark.read.parquet(str(tmp_path / "out" / "outbox")).collect()
    kept = spark.read.parquet(str(tmp_path / "out" / "alerts")).where("rule = 'stddev'").count()
    assert sorted(r["part"] for r in parts) == list(range(kept + 1)) and len({r["batch_id"] for r in parts}) == 1
