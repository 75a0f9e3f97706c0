"""Row validation: ordered error lists over cleaned rows."""

from reviewflow.operators import validation
from reviewflow.operators.cleaning import clean_reviews
from helpers import review, reviews_df


def _verdicts(spark, rows):
    v = validation.validate(clean_reviews(reviews_df(spark, rows)))
    return [(r["errors"], r["status"]) for r in v.collect()]


def test_all_checks_in_order_without_stopping(spark):
    got = _verdicts(spark, [review(overall="abc", reviewerID=None, reviewText="?!...")])
    assert got == [(["overall value out of range", "review id is empty", "review text is empty"], False)]


def test_valid_and_whitespace_rows_pass(spark):
    got = _verdicts(spark, [review(), review(reviewerID=" "), review(reviewText="! !")])
    assert got == [([], True)] * 3


def test_each_check(spark):
    rows = [review(overall="0.9"), review(overall="6.0"), review(overall=None), review(reviewerID=""),
            review(reviewText=None), review(reviewText="好评")]
    got = [e for e, _ in _verdicts(spark, rows)]
    assert got == [["overall value out of range"]] * 3 + [["review id is empty"]] + [["review text is empty"]] * 2


def test_accepted_plus_rejected_is_everything(spark, data_dir):
    from reviewflow.plans import reports

    root = str(data_dir / "sf0.001")
    n = reports.clean_reviews(spark, root).count()
    a = reports.accepted_reviews(spark, root)
    r = reports.rejected_reviews(spark, root)
    assert a.count() + r.count() == n
    assert "errors" not in a.columns and "status" not in a.columns
    assert r.filter("size(errors) = 0").count() == 0


def test_error_counts_has_three_rows_even_when_clean(spark):
    v = validation.validate(clean_reviews(reviews_df(spark, [review()])))
    assert sorted(tuple(r) for r in validation.error_counts(v).collect()) == [
        ("overall value out of range", 0), ("review id is empty", 0), ("review text is empty", 0)]
