"""Nested and queued updates, version history, the alert's parts, file imports and sentiment.

All reviews, requests and broken lines here are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import same_multiset, spark_rows
from helpers import review, reviews_df
from reviewflow.operators import anomalies, cleaning, summaries, text_models
from reviewflow.plans import category_import, jobs, reports, store_ops
from reviewflow.sources import tables

DAY = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_updates_reach_fields_and_list_elements(spark):
    df = reviews_df(spark, [review(asin="A", style=(" 50 ml", "red", None), image=["u1", "u2"]), review(asin="B", style=None, image=None),
                            review(asin="C", style=("50 ml", None, "Oil"), image=["u3"])])
    out = store_ops.update_where(df, "style.size", " 50 ml", "style.size", "50 ml")
    out = store_ops.update_where(out, "style.format", None, "style.format", "unknown")
    out = store_ops.update_where(out, "image", "u2", "flag", "hidden", {"flag": T.StringType()})
    assert out.drop("flag").schema.simpleString() == df.schema.simpleString()
    got = {r["asin"]: (tuple(r["style"]), r["flag"]) for r in out.collect()}
    assert got == {"A": (("50 ml", "red", "unknown"), "hidden"), "B": ((None, None, "unknown"), None), "C": (("50 ml", None, "Oil"), None)}
    for names in (("style.colour", "asin"), ("asin", "style.colour"), ("asin", "style")):
        with pytest.raises(ValueError):
            store_ops.update_where(df, names[0], "A", names[1], "x")


def test_nested_updates_run_twice_change_nothing(spark, data_dir):
    once = jobs.update_nested_fields(spark, str(data_dir / "sf0.001"))
    assert once.where("moderation_flag = 'hidden'").count() and not once.where("style.format IS NULL OR style.size = ' 50 ml'").count()
    url = once.agg(F.min(F.array_min("image"))).first()[0]
    again = store_ops.update_where(once, "style.size", " 50 ml", "style.size", "50 ml")
    again = store_ops.update_where(again, "style.format", None, "style.format", "unknown")
    again = store_ops.update_where(again, "image", url, "moderation_flag", "hidden")
    assert same_multiset(spark_rows(once), spark_rows(again))[0]


def test_queued_requests_equal_single_updates_in_order(spark):
    rng = random.Random(5)
    store = cleaning.clean_reviews(reviews_df(spark, [
        review(asin=rng.choice("ABC"), reviewerID=rng.choice(["U1", "U2", None]), verified=rng.choice([True, False, None]), summary=rng.choice(["x", "y"]))
        for _ in range(60)]))
    pick = {"asin": ["A", "B", None], "reviewerID": ["U1", None], "verified": ["true", "false", None], "summary": ["x", "y", "z"], "colour": ["red"]}
    sets = {"overall": ["4", "+3", "five", None], "verified": ["true", "false", "yes"], "summary": ["x", "z", ""], "flag": ["f", None], "style": ["q"]}
    rows = []
    for i in range(60):
        f, u = rng.choice(list(pick)), rng.choice(list(sets))
        rows.append((i, DAY + dt.timedelta(hours=rng.randint(0, 5)), "ops", f, rng.choice(pick[f]), u, rng.choice(sets[u])))
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, requested_by string, filter_column string, filter_value string, "
                                           "update_column string, update_value string")
    new = {"flag": T.StringType()}
    got, refused = store_ops.apply_requests(store, requests, new)
    want, bad = store.withColumn("flag", F.lit(None).cast("string")), set()
    for i, _, _, f, v, u, w in sorted(rows, key=lambda r: (r[1], r[0])):
        try:
            want = store_ops.update_where(want, f, v, u, w).checkpoint()
        except ValueError:
            bad.add(i)
    ok, why = same_multiset(spark_rows(got), spark_rows(want))
    assert ok, why
    assert {r["request_id"] for r in refused.collect()} == bad and bad


def test_cases_of_queued_requests_are_dealt_out_by_their_work(spark, monkeypatch):
    monkeypatch.setattr(store_ops, "STEPS_EACH", 10)
    store = cleaning.clean_reviews(reviews_df(spark, [review(asin=f"A{i}", verified=i % 2 == 0, summary="x") for i in range(20)]))
    rows = [(2 * i, DAY, "ops", "asin", f"A{i}", "verified", "true") for i in range(20)] + [(2 * i + 1, DAY, "ops", "verified", "true", "summary", f"s{i}") for i in range(19)]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, requested_by string, filter_column string, filter_value string, "
                                           "update_column string, update_value string")
    got, _ = store_ops.apply_requests(store, requests)
    # Twenty cases go through nineteen requests each.
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    assert {r["asin"]: (r["verified"], r["summary"]) for r in got.collect()} == {f"A{i}": (True, "s18" if i < 19 or i % 2 == 0 else "x") for i in range(20)}


def test_versions_follow_each_other_and_end_in_what_the_store_keeps(spark, data_dir):
    root = str(data_dir / "sf0.01")
    history = jobs.review_version_history(spark, root).collect()
    by_key = {}
    for r in sorted(history, key=lambda r: r["version"]):
        by_key.setdefault((r["asin"], r["reviewerID"], r["unixReviewTime"]), []).append(r)
    what = lambda r: (r["overall"], r["reviewText"], r["reviewerName"], r["summary"])
    for versions in by_key.values():
        assert [v["version"] for v in versions] == list(range(1, len(versions) + 1)) and versions[-1]["valid_to"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] == b["valid_from"] > a["valid_from"] and what(a) != what(b)
    kept = {(r["asin"], r["reviewerID"], r["unixReviewTime"]): what(r) for r in jobs.upsert_review_batch(spark, root).collect()}
    assert kept == {key: what(versions[-1]) for key, versions in by_key.items()}
    assert any(len(v) > 1 for v in by_key.values())


def test_unchanged_deliveries_start_no_version(spark):
    at = lambda n: DAY + dt.timedelta(days=n)
    stored = reviews_df(spark, [review(overall="5", ingested_at=at(0)), review(overall="5", ingested_at=at(1)), review(overall=None, ingested_at=at(3)),
                                review(overall=None, ingested_at=at(4)), review(overall="1", ingested_at=at(5))])
    incoming = reviews_df(spark, [review(overall="4", ingested_at=at(3)), review(overall="2", ingested_at=at(3))]).withColumn(
        "batch_file", F.lit("f")).withColumn("line_no", F.col("overall").cast("long"))
    got = store_ops.version_history(stored, incoming).orderBy("version").collect()
    assert [(r["overall"], r["valid_from"].day) for r in got] == [("5", 1), ("4", 4), (None, 5), ("1", 6)]


def test_alert_parts_hold_every_deviation_in_order(spark, data_dir):
    root = str(data_dir / "sf0.01")
    parts = jobs.alert_message(spark, root).orderBy("part").collect()
    found = reports.alert_report(spark, root).where("rule = 'stddev'").orderBy(F.asc_nulls_last("asin")).collect()
    assert [p["part"] for p in parts] == list(range(len(found) + 1))
    assert "".join(p["text"] for p in parts) == f"{anomalies.STDDEV_HEADING} \n\n" + "".join(r["text"] for r in found)
    quiet = spark.createDataFrame([("A", 3.0, 4.0)], "asin string, Average_ratings double, standard_dev double")
    assert not anomalies.alert_message(quiet).count()


def test_category_files_are_imported_with_the_right_line_numbers(spark, tmp_path, monkeypatch):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "600")  # several blocks for each file
    try:
        bad = set()
        for category in ("beauty", "hair_care"):
            folder = tmp_path / "landing" / category / "2026-01-01"
            folder.mkdir(parents=True)
            lines = [f'{{"asin": "P{i % 3}", "reviewerID": "U{i}", "overall": {i % 7}, "reviewText": "fine"}}' for i in range(60)]
            for i in (0, 17, 41, 59):
                lines[i] = lines[i][:25 if i else 0]
                bad.add((category, i + 1, lines[i]))
            (folder / "batch-1.json").write_text("\n".join(lines) + "\n")
        got = category_import.import_category_files(spark, f"{tmp_path}/landing/*/*/*.json", f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    valid = sum(1 <= i % 7 <= 5 and i not in (0, 17, 41, 59) for i in range(60))
    assert {r["category"]: r["count"] for r in got.groupBy("category").count().collect()} == {"beauty": valid, "hair_care": valid}
    found = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {(r["batch_file"].split("/")[-3], r["line_no"], r["line"]) for r in found} == bad and len(found) == len(bad)
    assert spark.read.parquet(f"{tmp_path}/out/audit").count() == 120 - 2 * valid
    assert spark.read.parquet(f"{tmp_path}/out/product_stats").count() == 3


def test_sentiment_follows_the_stars_but_not_the_row(spark, data_dir):
    rated = summaries.with_rating(tables.reviews(spark, str(data_dir / "sf0.01")))
    # The rating stands in for the product, so that the result shows it.
    found = text_models.summary_text_agreement(rated.withColumn("asin", F.col("rating").cast("string"))).collect()
    assert all(-1 <= s <= 1 for r in found for s in (r["text_sentiment"], r["summary_sentiment"]))
    assert all(r["disagree"] == (min(r[3], r[4]) <= -0.5 and max(r[3], r[4]) >= 0.5) for r in found)
    high, low = ([r for r in found if r["asin"] in stars] for stars in (("4", "5"), ("1", "2")))
    share = sum(r["text_sentiment"] > 0 for r in high) / len(high) + sum(r["text_sentiment"] < 0 for r in low) / len(low)
    mean = lambda rows: sum(r["summary_sentiment"] for r in rows) / len(rows)
    assert share / 2 >= 0.85 and mean(high) - mean(low) >= 0.25
    one = reviews_df(spark, [review(reviewText="Good oil", summary="good oil", overall=str(1 + i % 5)) for i in range(20)]
                     + [review(reviewText="bad smell", summary="Good oil", overall="1")])
    same = text_models.summary_text_agreement(summaries.with_rating(one)).where("text_sentiment IS NOT NULL").collect()
    assert len({r["summary_sentiment"] for r in same if r["text_sentiment"] != same[0]["text_sentiment"]}) <= 1
