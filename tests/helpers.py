"""Builders for small review tables used by the tests."""

from reviewflow import schemas


def review(**kw):
    base = dict(asin="A", reviewerID="U1", reviewerName="Kim", overall="5.0", reviewText="Good product",
                summary="ok", unixReviewTime=1600000000, reviewTime="09 13, 2020", verified=True, vote=None,
                style=None, image=None, category="beauty", ingested_at=None)
    base.update(kw)
    return tuple(base[c] for c in schemas.REVIEW_COLUMNS)


def reviews_df(spark, rows):
    import datetime as dt

    fixed = []
    for r in rows:
        r = list(r)
        if r[-1] is None:
            r[-1] = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
        fixed.append(tuple(r))
    return spark.createDataFrame(fixed, schemas.REVIEWS)
