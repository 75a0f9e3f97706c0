"""Broken landing lines, reviews saved from them, repeated files and erasure, on rows made up for the tests."""

import datetime as dt
import hashlib
import json
import random

import pytest

from helpers import review, reviews_df
from reviewflow import schemas
from reviewflow.operators import duplicates, moderation, summaries
from reviewflow.plans import feed_care
from reviewflow.sources.json_text import fault, leading_objects

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
GOOD = {"asin": "B1", "reviewerID": "AB12", "overall": 4.0, "reviewText": "It works"}


def _lines(spark, rows, schema=schemas.QUARANTINED_LINES):
    return spark.createDataFrame([(*r, AT) if len(r) == 3 else r for r in rows], schema)


def test_every_beginning_of_an_object_is_truncated():
    rnd = random.Random(1)

    def value(depth):
        kind = rnd.randrange(7 if depth else 5)
        return [None, True, rnd.uniform(-9, 9) * 10 ** rnd.randrange(-20, 20), rnd.randrange(-99, 99), "a\"\\\nü{}[],:"[:rnd.randrange(12)],
                lambda: [value(depth - 1) for _ in range(rnd.randrange(4))],
                lambda: {f"k{i}": value(depth - 1) for i in range(rnd.randrange(4))}][kind]

    def built(x):
        x = x() if callable(x) else x
        return [built(y) for y in x] if isinstance(x, list) else {k: built(y) for k, y in x.items()} if isinstance(x, dict) else x

    for _ in range(200):
        text = json.dumps({"first": built(value(3)), "second": built(value(3))}, ensure_ascii=rnd.random() < 0.5, indent=rnd.choice([None, 1]))
        assert fault(text) is None and leading_objects(text) == [text]
        assert {fault(text[:i]) for i in range(1, len(text))} == {"truncated"}
        assert fault(text + "}") == fault(text + text) == "trailing text"


@pytest.mark.parametrize("text, expected", [
    (None, "empty"), (" \t\r\n", "empty"), ("[1]", "not an object"), ("null", "not an object"), ("{broken", "not an object"), ("{'a': 1}", "not an object"),
    ('{"a": 01}', "not an object"), ('{"a": NaN}', "not an object"), ('{"a": 1,}', "not an object"), ('{"a": "\t"}', "not an object"),
    ('{"a": tr', "truncated"), ('{"a": -', "truncated"), ('{"a": "\\u00', "truncated"), ('{"a": 1} // end', "trailing text"), (' {"a": {}} ', None)])
def test_faults(text, expected):
    assert fault(text) == expected


def test_long_and_deep_lines():
    assert fault('{"a": "' + "x" * 2_000_000) == "truncated"
    assert fault('{"a": ' + "[" * 5000 + "]" * 5000 + "}") is None


def test_rejected_lines_are_counted_by_category_and_fault(spark):
    old = _lines(spark, [("landing/x/d/f", 1, ""), ("landing/x/d/f", 2, " "), ("elsewhere", 1, "[1]"), ("landing/x/d/f", 3, json.dumps(GOOD))])
    new = _lines(spark, [("landing/x/d/g", 1, '{"a'), ("landing/x/d/g", 2, json.dumps(GOOD)), ("landing/x/d/g", 3, "")], schemas.REVIEW_LINES)
    got = sorted(map(tuple, feed_care.rejected_lines(old, new).select("category", "fault", "fault_lines", "batch_file", "line_no").collect()), key=repr)
    assert got == sorted([("x", "empty", 3, "landing/x/d/f", 1), ("x", "empty", 3, "landing/x/d/f", 2), ("x", "empty", 3, "landing/x/d/g", 3),
                          (None, "not an object", 1, "elsewhere", 1), ("x", "truncated", 1, "landing/x/d/g", 1)], key=repr)


def test_replay_saves_whole_objects_once(spark, tmp_path):
    good, bad = json.dumps(GOOD), json.dumps(GOOD | {"overall": 9})
    table = _lines(spark, [("f", 1, good + bad + " " + good + good[:20]), ("f", 2, good[:-3]), ("f", 3, f"[{good}]"), ("f", 4, good + " // end")])
    for _ in range(2):
        store = feed_care.replay_quarantine(spark, table, str(tmp_path))
        assert sorted((r["line_no"], r["object_no"], r["asin"], r["overall"]) for r in store.collect()) == [(1, 1, "B1", 4), (1, 3, "B1", 4), (4, 1, "B1", 4)]
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 1
    more = table.union(_lines(spark, [("f", 5, good)]))
    assert feed_care.replay_quarantine(spark, more, str(tmp_path)).count() == 4


def test_a_file_delivered_again_is_found(spark):
    good, later = json.dumps(GOOD), AT + dt.timedelta(days=1)
    rows = [(f, n, line, at) for f, at in (("b", later), ("c", AT), ("a", later)) for n, line in ((1, good), (2, "broken"), (3, good))]
    rows += [("retry", 1, good, later), ("retry", 2, good, later), ("retry", 3, "broken", later), rows[0]]
    got = sorted(map(tuple, feed_care.redelivered_files(_lines(spark, rows, schemas.REVIEW_LINES)).drop("arrived_at").collect()))
    # One line of file b is in the table twice: it would be stored twice, but is one line of its file.
    assert got == [("a", "c", 3, 2), ("b", "c", 4, 3)]
    assert feed_care.redelivered_files(_lines(spark, [], schemas.REVIEW_LINES)).count() == 0


def test_erased_reviewers_leave_nothing(spark, tmp_path):
    asked = [" ab12\n", "AB12", "ZZ9", "not one", "", None]
    requests = spark.createDataFrame([(i, AT, "x", "reviewerID", v, "vote", "1") for i, v in enumerate(asked)] + [(9, AT, "x", "asin", "B1", "vote", "1")], schemas.UPDATE_REQUESTS)
    reviews = reviews_df(spark, [review(reviewerID=r) for r in ("AB12", "ab12 ", "AB123", None, "")])
    lines = _lines(spark, [("f", 1, '{"reviewerID": "AB12", "by": "ab12"'), ("f", 2, "xAB12"), ("f", 3, "éAb12é"), ("f", 4, "ab12"), ("f", 4, "ab12"), ("f", 5, None), ("f", 6, "ABı2")])
    orders = feed_care.erasure_orders(requests)
    report = feed_care.erase_reviewers(orders, reviews, {"lines": lines}, f"{tmp_path}/one")
    assert sorted(map(tuple, report.collect())) == [("AB12", 2, 4), ("ZZ9", 0, 0)]
    kept = spark.read.parquet(f"{tmp_path}/one/reviews"), spark.read.parquet(f"{tmp_path}/one/lines")
    assert sorted(r["reviewerID"] or "" for r in kept[0].collect()) == ["", "", "AB123"]
    assert sorted(r["line_no"] for r in kept[1].collect()) == [2, 5, 6]
    again = feed_care.erase_reviewers(orders, kept[0], {"lines": kept[1]}, f"{tmp_path}/two")
    assert sorted(map(tuple, again.collect())) == [("AB12", 0, 0), ("ZZ9", 0, 0)]


def test_periods_open_and_close(spark):
    day = lambda d: dt.datetime(2026, 1, d, 12, tzinfo=dt.timezone.utc)
    rated = summaries.with_rating(reviews_df(spark, [review(asin=None, overall=o, ingested_at=day(d)) for d, o in ((1, "1"), (3, "5"), (5, "x"), *[(8, "1")] * 60)]))
    got = sorted(map(tuple, moderation.anomaly_periods(rated).filter("rule = 'mean'").collect()))
    assert got == [("mean", None, dt.date(2026, 1, 1), dt.date(2026, 1, 3), 1), ("mean", None, dt.date(2026, 1, 8), None, 62)]


def test_empty_tables_give_empty_results(spark, tmp_path):
    none = _lines(spark, [])
    assert feed_care.replay_quarantine(spark, none, f"{tmp_path}/replay").count() == 0
    assert feed_care.rejected_lines(none).count() == 0
    orders = feed_care.erasure_orders(spark.createDataFrame([], schemas.UPDATE_REQUESTS))
    assert feed_care.erase_reviewers(orders, reviews_df(spark, []), {"lines": none}, f"{tmp_path}/erased").count() == 0
    rated = summaries.with_rating(reviews_df(spark, []))
    for job in (moderation.moderation_queue, moderation.product_complaint_words, moderation.anomaly_periods):
        assert job(rated).count() == 0


def test_complaint_words_of_crowded_products(spark, monkeypatch):
    # Made-up reviews: one product has far more than others, and some people review it several times.
    rows = [("A" if i % 5 else f"B{i % 3}", f"u{i % 70}", f"w{i % 7} w{i % 11} w{i % 13}", 1 + i % 5) for i in range(400)]
    rated = spark.createDataFrame(rows, "asin string, reviewerID string, reviewText string, rating int")
    found = []
    for size in (10, 1000):
        monkeypatch.setattr(moderation, "REVIEWS_EACH", size)
        found.append(sorted(map(tuple, moderation.product_complaint_words(rated).collect())))
    assert found[0] == found[1] and {r[0] for r in found[0]} >= {"A", "B0"}


def test_copied_texts_are_compared_by_digest(spark):
    long = "the same made-up praise for every product. " * 50
    rows = reviews_df(spark, [review(asin="A", reviewerID="U1", reviewText=long), review(asin="B", reviewerID="U2", reviewText=long.upper()),
                              review(asin="C", reviewerID="U3", reviewText="short"), review(asin="D", reviewerID="U4", reviewText="short"),
                              review(asin="E", reviewerID="U5", reviewText=None), review(asin="F", reviewerID="U6", reviewText=None)])
    by_text = duplicates.copied_review_texts(rows).collect()
    by_digest = duplicates.copied_review_texts(rows, digests=True).collect()
    assert len(by_text) == 1 and [(bytes(r[0]), *r[1:]) for r in by_digest] == [(hashlib.sha256(r[0].encode()).digest(), *r[1:]) for r in by_text]
    queue = moderation.moderation_queue(summaries.with_rating(rows)).collect()
    assert sorted((r["reviewerID"], r["copied_texts"]) for r in queue) == [("U1", 1), ("U2", 1)]
