"""Physical plans: pruned scans, one shuffle per summary, no Python in the hot path."""

from reviewflow.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_read_two_columns_and_shuffle_once(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.product_rating_stats(spark, str(data_dir / "sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<asin:string,overall:string>" in plan
    assert "HashAggregate" in plan


def test_cleaning_and_validation_have_no_shuffle_or_python(spark, data_dir):
    from reviewflow.operators import cleaning, validation
    from reviewflow.sources import tables

    raw = tables.reviews(spark, str(data_dir / "sf0.01"))
    plan = _plan(validation.accepted(validation.clean_and_validate(raw, cleaning.clean_reviews)))
    assert "Exchange" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_reports_use_no_python_udfs(spark, data_dir):
    root = str(data_dir / "sf0.01")
    for name in ["product_reviewer_summary", "rating_histogram", "alert_report", "word_counts_by_rating",
                 "copied_review_texts", "top_helpful_reviews", "running_product_mean", "merge_category_feeds"]:
        plan = _plan(getattr(reports, name)(spark, root))
        assert "EvalPython" not in plan, name


def test_catalog_join_meets_one_row_per_product(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = reports.product_stats_with_catalog(spark, str(data_dir / "sf0.01"))
        opt = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The review side is aggregated before the join.
    assert opt.index("Aggregate") > opt.index("Join")


def _final_plan(df) -> str:
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0]


def test_monitoring_scans_the_reviews_once(spark, data_dir):
    root = str(data_dir / "sf0.01")
    # Findings and gate share one aggregate of the reviews.
    assert "ReusedExchange [asin" in _final_plan(reports.alert_report(spark, root))
    plan = _final_plan(reports.anomalies_with_catalog(spark, root))
    assert sum("FileScan" in line and "overall" in line for line in plan.splitlines()) == 1
