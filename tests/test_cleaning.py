"""Cleaning rules: rating cast, text stripping and name normalisation."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewflow.functions.ratings import cast_rating
from reviewflow.functions.text import normalize_name, strip_text
from reviewflow.operators.cleaning import clean_reviews
from helpers import review, reviews_df


@pytest.mark.parametrize("raw,expected", [
    ("1.0", 1), ("5.9", 5), ("4.7", 4), ("0.9", 0), ("6.0", 6), ("-1", -1), ("10", 10), (" 4 ", 4),
    ("5", 5), ("-0.9", 0), ("+3.2", 3), ("\t2\n", 2),
    ("abc", None), ("five", None), ("", None), (None, None), ("4.", None), (".5", None), ("1e0", None),
    ("4 5", None), ("99999999999", None),
])
def test_cast_rating(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(cast_rating("v").alias("r")).first()["r"]
    assert got == expected


@pytest.mark.parametrize("raw,expected", [
    ("Don't re-buy!", "Dont rebuy"), ("a\tb\nc", "a\tb\nc"), ("! !", " "), ("?!...", ""),
    ("好评", ""), (None, None), ("under_score", "under_score"), ("emoji 😀 ok", "emoji  ok"),
    ("vt\x0bff\x0c", "vt\x0bff\x0c"),
])
def test_strip_text(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(strip_text("v").alias("r")).first()["r"]
    assert got == expected


@pytest.mark.parametrize("raw,expected", [
    ("José M. Ünal_2", "jos m nal_2"), ("A", "a"), (None, None), ("", ""), ("Best Deals 4U!!", "best deals 4u"),
])
def test_normalize_name(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(normalize_name("v").alias("r")).first()["r"]
    assert got == expected


_KEEP = re.compile(r"[^A-Za-z0-9_ \t\n\x0b\f\r]")


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_strip_matches_python_reference_and_is_idempotent(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    out = [r["s"] for r in df.select(strip_text("v").alias("s")).collect()]
    assert out == [_KEEP.sub("", t) for t in texts]
    again = [r["s"] for r in spark.createDataFrame([(t,) for t in out], "v string")
             .select(strip_text("v").alias("s")).collect()]
    assert again == out


def test_clean_reviews_keeps_other_columns_and_is_idempotent(spark):
    rows = [review(overall="4.7", reviewerName="José!", reviewText="Nice, really.", style=("S", None, None),
                   image=["u1"]),
            review(overall=None, reviewerName=None, reviewText=None)]
    df = reviews_df(spark, rows)
    once = clean_reviews(df)
    assert once.columns == df.columns
    first = once.collect()
    assert first[0]["overall"] == 4 and first[0]["reviewerName"] == "jos" and first[0]["reviewText"] == "Nice really"
    assert first[0]["style"]["size"] == "S" and first[0]["image"] == ["u1"]
    twice = clean_reviews(once.withColumn("overall", F.col("overall").cast("string"))).collect()
    assert [tuple(r) for r in twice] == [tuple(r) for r in first]


def test_shorthand_classes_equal_the_spelled_out_ascii_classes(spark):
    from reviewflow.functions import text

    # Every code point of the basic plane (surrogates skipped) and a few
    # supplementary ones, each alone and between two letters.
    points = [c for c in range(0x10000) if not 0xD800 <= c <= 0xDFFF] + [0x1F600, 0x20000, 0x10FFFF]
    rows = [(chr(c),) for c in points] + [(f"a{chr(c)}b",) for c in points]
    df = spark.createDataFrame(rows, "t string")
    spelled = {
        "drop": F.regexp_replace("t", "[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]+", ""),
        "kept": F.col("t").rlike("[A-Za-z0-9_ \\t\\n\\x0B\\f\\r]"),
        "words": F.split("t", "[^A-Za-z0-9_]+"),
        "fold": F.regexp_replace("t", "[ \\t\\n\\x0B\\f\\r]+", " "),
    }
    short = {
        "drop": text.strip_text("t"),
        "kept": text.has_kept_char("t"),
        "words": F.split("t", text.NON_WORD_RUN),
        "fold": F.regexp_replace("t", "\\s+", " "),
    }
    for name in spelled:
        assert df.filter(~short[name].eqNullSafe(spelled[name])).count() == 0, name
    # The kept set is exactly ASCII letters, digits, underscore and six spaces.
    kept = {r["t"] for r in df.filter(F.length("t") == 1).filter(text.strip_text("t") == F.col("t")).collect()}
    want = {chr(c) for c in range(128) if chr(c).isalnum() or chr(c) in "_ \t\n\x0b\f\r"}
    assert kept == want
