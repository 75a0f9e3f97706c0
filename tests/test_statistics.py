"""Rating statistics, exact half-up rounding, anomaly rules, gate and alert text."""

from fractions import Fraction
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewflow.functions.ratings import half_up_ratio
from reviewflow.operators import anomalies, summaries


def _half_up(num: int, den: int) -> float:
    q = Fraction(abs(num) * 100, den)
    whole = math.floor(q + Fraction(1, 2))
    return math.copysign(whole, num) / 100 if num else 0.0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(1, 400)), min_size=1, max_size=40))
def test_half_up_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r["m"] for r in df.select(half_up_ratio(F.col("s"), F.col("n")).alias("m")).collect()]
    assert got == [_half_up(s, n) for s, n in pairs]


def _stats(spark, ratings_per_product):
    rows = [(f"P{i}", r) for i, rs in enumerate(ratings_per_product) for r in rs]
    df = spark.createDataFrame(rows, "asin string, rating int")
    return summaries.product_rating_stats(df)


CASES = [
    ([1, 1, 1], 1.0, 0.0, True, True),
    ([1] * 39 + [2], 1.03, 0.16, True, True),
    ([1] * 10 + [2], 1.09, 0.3, True, True),
    ([1] * 9 + [2], 1.1, 0.32, False, True),
    ([1] * 9 + [0], 0.9, 0.32, True, True),
    ([1, 5], 3.0, 2.83, False, True),
    ([1, 5, 9], 5.0, 4.0, False, False),
    ([4, None], 4.0, None, False, True),
    ([None], None, None, False, True),
]


@pytest.mark.parametrize("ratings,mean,sd,mean_flag,sd_flag", CASES)
def test_statistics_and_rules(spark, ratings, mean, sd, mean_flag, sd_flag):
    stats = _stats(spark, [ratings])
    row = stats.first()
    assert (row["Average_ratings"], row["standard_dev"]) == (mean, sd)
    assert anomalies.mean_anomalies(stats).count() == int(mean_flag)
    assert anomalies.stddev_anomalies(stats).count() == int(sd_flag)


@pytest.mark.parametrize("sd,flagged", [(3.59, True), (4.40, True), (3.60, False), (4.39, False), (None, True)])
def test_deviation_edges(spark, sd, flagged):
    stats = spark.createDataFrame([("P", 3.0, sd)], "asin string, Average_ratings double, standard_dev double")
    assert anomalies.stddev_anomalies(stats).count() == int(flagged)


@pytest.mark.parametrize("mean,flagged", [(0.9, True), (1.09, True), (1.1, False), (0.89, False), (None, False)])
def test_mean_edges(spark, mean, flagged):
    stats = spark.createDataFrame([("P", mean, 1.0)], "asin string, Average_ratings double, standard_dev double")
    assert anomalies.mean_anomalies(stats).count() == int(flagged)


@pytest.mark.parametrize("mean,sd,fire", [(1.0, 0.0, True), (1.0, 4.0, False), (3.0, 0.0, False), (3.0, 4.0, False)])
def test_gate(spark, mean, sd, fire):
    stats = spark.createDataFrame([("P", mean, sd)], "asin string, Average_ratings double, standard_dev double")
    assert anomalies.alert_gate(stats).first()["fire"] is fire
    assert anomalies.alert_report(stats).count() == (2 if fire else 0)


def test_gate_on_empty_input(spark):
    stats = spark.createDataFrame([], "asin string, Average_ratings double, standard_dev double")
    assert tuple(anomalies.alert_gate(stats).first()) == (0, 0, False)


def test_alert_text(spark):
    stats = spark.createDataFrame([("L0", 1.0, 0.0), ("S0", 3.0, None), (None, 1.03, 1.0)],
                                  "asin string, Average_ratings double, standard_dev double")
    rows = {(r["rule"], r["asin"]): r for r in anomalies.alert_report(stats).collect()}
    assert rows[("mean", "L0")]["text"] == "Prod_id: L0\naverage: 1.0\n"
    assert rows[("stddev", "S0")]["text"] == "Prod_id: S0\nstandard dev: None\n"
    assert rows[("mean", None)]["text"] == "Prod_id: None\naverage: 1.03\n"
    assert rows[("mean", "L0")]["subject"] == anomalies.SUBJECT
    assert rows[("stddev", "S0")]["heading"] == anomalies.STDDEV_HEADING


def test_incremental_moments_match_batch_statistics(spark, data_dir):
    from reviewflow.plans import incremental, reports

    root = str(data_dir / "sf0.01")
    from reviewflow.sources import tables

    from compare import same_multiset, spark_rows

    batch = spark_rows(reports.product_rating_stats(spark, root))
    merged = incremental.stats_from_moments(incremental.moments(tables.reviews(spark, root)))
    ok, why = same_multiset(spark_rows(merged), batch)
    assert ok, why
