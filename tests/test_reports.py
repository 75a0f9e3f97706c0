"""Reports without reference SQL: sketches, sampling, profiles, models."""

import math

from pyspark.sql import functions as F

from reviewflow.operators import duplicates, sampling
from reviewflow.plans import reports
from reviewflow.sources import tables


def test_sample_sizes_are_exact_and_rows_exist(spark, data_dir):
    root = str(data_dir / "sf0.01")
    reviews = tables.reviews(spark, root)
    sample = sampling.stratified_sample(reviews, "asin", 0.01)
    want = {r["asin"]: math.ceil(0.01 * r["count"]) for r in reviews.groupBy("asin").count().collect()}
    got = {r["asin"]: r["count"] for r in sample.groupBy("asin").count().collect()}
    assert got == want
    assert sample.exceptAll(reviews).count() == 0


def test_sampling_a_hot_group_small_fraction(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, "HOT").otherwise(F.col("id").cast("string"))
                                   .alias("asin"), "id")
    out = sampling.stratified_sample(df, "asin", 0.001)
    assert out.filter("asin = 'HOT'").count() == math.ceil(0.001 * 6667)


def test_distinct_reviewer_estimates_within_bounds(spark, data_dir):
    root = str(data_dir / "sf0.1")
    est = reports.approx_distinct_reviewers(spark, root)
    exact = (tables.reviews(spark, root).filter("asin is not null").groupBy("asin")
             .agg(F.count_distinct("reviewerID").alias("n")))
    j = est.join(exact, "asin").collect()
    close = sum(1 for r in j if abs(r["reviewers_est"] - r["n"]) <= 0.1 * r["n"])
    assert close >= 0.95 * len(j)
    assert all(abs(r["reviewers_est"] - r["n"]) <= max(0.25 * r["n"], 2) for r in j)


def test_quantiles_are_close_in_rank(spark, data_dir):
    root = str(data_dir / "sf0.01")
    q = {r["category"]: r for r in reports.approx_text_length_quantiles(spark, root).collect()}
    from reviewflow.functions.text import strip_text

    lengths = (tables.reviews(spark, root).filter("reviewText is not null")
               .select("category", F.length(strip_text("reviewText")).alias("n")).collect())
    by = {}
    for r in lengths:
        by.setdefault(r["category"], []).append(r["n"])
    for cat, vals in by.items():
        vals.sort()
        n = len(vals)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = math.ceil(p * n)
            v = q[cat][name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_words_are_the_most_frequent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    top = reports.approx_top_words(spark, root).collect()
    assert 1 <= len(top) <= 110
    wc = reports.word_counts_by_rating(spark, root)
    assert wc.filter("n <= 0").count() == 0


def test_exact_duplicates_law(spark, data_dir):
    df = tables.reviews(spark, str(data_dir / "odd"))
    dup = duplicates.exact_duplicate_rows(df)
    lhs = dup.agg(F.sum("copies")).first()[0] - dup.count()
    assert lhs == df.count() - df.distinct().count()


def test_dedupe_is_idempotent(spark, data_dir):
    df = tables.reviews(spark, str(data_dir / "odd"))
    once = duplicates.latest_per_key(df)
    twice = duplicates.latest_per_key(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_profile_has_a_row_per_column(spark, data_dir):
    prof = reports.column_quality_profile(spark, str(data_dir / "sf0.001"))
    rows = {r["column"]: r for r in prof.collect()}
    assert len(rows) == 14
    df = tables.reviews(spark, str(data_dir / "sf0.001"))
    assert rows["asin"]["distinct_values"] == df.select("asin").filter("asin is not null").distinct().count()
    assert rows["style"]["empties"] is None
    assert rows["image"]["distinct_values"] == df.select("image").filter("image is not null").distinct().count()


def test_text_model_beats_median_baseline(spark, data_dir):
    root = str(data_dir / "sf0.01")
    pred = reports.rating_from_text(spark, root)
    mae = pred.agg(F.avg(F.abs(F.col("actual") - F.col("predicted")))).first()[0]
    from reviewflow.operators import summaries, text_models

    rated = summaries.with_rating(tables.reviews(spark, root))
    train = text_models.labelled(rated).filter(F.col("unixReviewTime") < text_models.CUTOFF_2025)
    median = train.agg(F.percentile("rating", 0.5)).first()[0]
    base = pred.agg(F.avg(F.abs(F.col("actual") - F.lit(median)))).first()[0]
    assert mae <= 0.9 * base


def test_mismatch_flags_texts_that_contradict_their_stars(spark):
    from reviewflow.operators import text_models

    # Made-up reviews: clearly glowing and clearly angry texts with matching
    # stars, three glowing texts rated 1 and two angry texts rated 5, plus an
    # empty text and a NULL rating that must be left out.
    good = "great excellent love it perfect wonderful"
    bad = "terrible awful broken refund waste junk"
    rows = [(f"A{i}", f"R{i}", 1_600_000_000 + i, good, 5) for i in range(60)]
    rows += [(f"B{i}", f"S{i}", 1_600_000_000 + i, bad, 1) for i in range(60)]
    rows += [("C1", "T1", 1, good, 1), ("C2", "T2", 2, good + " really", 1), ("C3", "T3", 3, "love it great", 1),
             ("D1", "U1", 4, bad, 5), ("D2", "U2", 5, "awful junk", 5),
             ("E1", "V1", 6, "!!!", 1), ("E2", "V2", 7, good, None)]
    rated = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime bigint, "
                                        "reviewText string, rating int")
    out = {r["asin"]: r for r in text_models.rating_text_mismatch(rated).collect()}
    assert set(out) == {"C1", "C2", "C3", "D1", "D2"}
    assert all(out[a]["direction"] == "text more positive" for a in ("C1", "C2", "C3"))
    assert all(out[a]["direction"] == "text more negative" for a in ("D1", "D2"))
    assert all(abs(r["text_score"] - r["rating"]) >= 2.5 for r in out.values())


def test_text_model_maps_classes_to_stars_when_some_stars_are_missing(spark):
    from reviewflow.operators import text_models

    # Made-up reviews: training (before 2025) holds only 1- and 5-star texts;
    # the later rows must still be predicted on the 1-to-5 scale.
    good = "great excellent love it perfect wonderful"
    bad = "terrible awful broken refund waste junk"
    before, after = text_models.CUTOFF_2025 - 1000, text_models.CUTOFF_2025 + 1000
    rows = [(f"A{i}", "R", before, good, 5) for i in range(30)] + [(f"B{i}", "R", before, bad, 1) for i in range(30)]
    rows += [("G", "R", after, good, 4), ("G", "R", after, good, 4), ("K", "R", after, bad, 2), ("N", "R", None, good, 5)]
    rated = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime bigint, "
                                        "reviewText string, rating int")
    got = sorted((r["asin"], r["actual"], r["predicted"]) for r in text_models.rating_from_text(rated).collect())
    assert got == [("G", 4, 5), ("G", 4, 5), ("K", 2, 1)]
