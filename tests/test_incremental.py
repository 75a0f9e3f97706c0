"""Incremental loading survives stops and restarts; statistics fold in any order."""

from pyspark.sql import functions as F

from compare import same_multiset, spark_rows
from reviewflow.plans import incremental, jobs, reports
from reviewflow.sources import tables


def test_restarted_load_equals_one_run(spark, data_dir, tmp_path):
    lines = tables.review_lines(spark, str(data_dir / "sf0.01"))
    one = incremental.incremental_batch_load(spark, lines, str(tmp_path / "one"))
    # Stop after every single file, then restart; also leave a half-written run behind.
    state = str(tmp_path / "steps")
    assert incremental.load_new_files(spark, lines, state, max_files=1) == 1
    (tmp_path / "steps" / "store" / "run_id=rcrashed").mkdir(parents=True)
    spark.range(1).write.parquet(str(tmp_path / "steps" / "store" / "run_id=rcrashed" / "junk"))
    while incremental.load_new_files(spark, lines, state, max_files=1):
        pass
    steps = incremental.committed(spark, state, "store")
    ok, why = same_multiset(spark_rows(steps.select(*one.columns)), spark_rows(one))
    assert ok, why
    files = spark.read.parquet(f"{state}/ledger").groupBy("batch_file").count()
    assert files.filter("count > 1").count() == 0
    assert files.count() == lines.select("batch_file").distinct().count()
    audit_one = incremental.committed(spark, str(tmp_path / "one"), "audit").drop("inserted_time")
    audit_steps = incremental.committed(spark, state, "audit").drop("inserted_time")
    ok, why = same_multiset(spark_rows(audit_steps), spark_rows(audit_one))
    assert ok, why


def test_load_matches_reconciliation(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    stored = incremental.incremental_batch_load(spark, tables.review_lines(spark, root), str(tmp_path / "s"))
    rec = reports.load_reconciliation(spark, root).agg(F.sum("accepted")).first()[0]
    assert stored.count() == rec


def test_folded_statistics_do_not_depend_on_grouping(spark, data_dir, tmp_path):
    root = str(data_dir / "sf0.01")
    reviews, lines = tables.reviews(spark, root), tables.review_lines(spark, root)
    files = sorted(r["batch_file"] for r in lines.select("batch_file").distinct().collect())
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    incremental.start_stats(spark, reviews, a)
    incremental.fold_files(spark, lines, a)
    incremental.start_stats(spark, reviews, b)
    for f in reversed(files):
        incremental.fold_files(spark, lines.filter(F.col("batch_file") == f), b)
    incremental.fold_files(spark, lines, b)
    ok, why = same_multiset(spark_rows(incremental.current_stats(spark, a)),
                            spark_rows(incremental.current_stats(spark, b)))
    assert ok, why
    parsed = jobs.json_review_scan(spark, root).select("asin", "overall")
    both = reviews.select("asin", "overall").unionByName(parsed)
    direct = incremental.stats_from_moments(incremental.moments(both))
    ok, why = same_multiset(spark_rows(incremental.current_stats(spark, a)), spark_rows(direct))
    assert ok, why
