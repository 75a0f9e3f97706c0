"""Outlier scores against a brute-force leave-one-out; recommendation properties."""

import math

import numpy as np
import pandas as pd

from reviewflow.operators import outliers


def test_outlier_scores_match_leave_one_out(spark):
    # Made-up reviews: three products of different sizes, one with a NULL key,
    # ratings out of range, a NULL text and punctuation that cleaning drops.
    rows = [("A", "u1", 1, "good", 5), ("A", "u2", 2, "good stuff!!", 5), ("A", "u3", 3, "bad", 1),
            ("A", "u4", 4, None, 4), ("A", "u5", 5, "fine fine fine fine", 4), ("A", "u6", 6, "x", 9),
            ("B", "u1", 1, "ok", 3), ("B", "u2", 2, "ok", 3), ("B", "u3", 3, "ok", 3),
            ("C", "u1", 1, "one", 5), ("C", "u2", 2, "two", 4), (None, "u9", 9, "no product", 5)]
    rated = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime bigint, "
                                        "reviewText string, rating int")
    got = {(r["asin"], r["reviewerID"]): r for r in outliers.review_outlier_scores(rated).collect()}

    df = pd.DataFrame(rows, columns=["asin", "reviewerID", "t", "text", "rating"])
    df = df[df.asin.notna() & df.rating.between(1, 5)].copy()
    df["len"] = df.text.fillna("").str.replace(r"[^\w\s]", "", regex=True).str.len()
    want = {}
    for _, g in df.groupby("asin"):
        if len(g) < outliers.MIN_OTHERS + 1:
            continue
        for i, row in g.iterrows():
            others = g.drop(index=i)
            zs = []
            for col in ("rating", "len"):
                sd = max(others[col].std(ddof=1), outliers.SD_FLOOR)
                zs.append((row[col] - others[col].mean()) / sd)
            want[(row.asin, row.reviewerID)] = zs
    assert set(got) == {(a, u) for a, u, *_ in rows}
    assert all(got[key]["score"] is None for key in set(got) - set(want))
    for key, (rz, lz) in want.items():
        r = got[key]
        assert math.isclose(r["rating_z"], rz, abs_tol=1e-9)
        assert math.isclose(r["length_z"], lz, abs_tol=1e-9)
        assert math.isclose(r["score"], math.hypot(rz, lz), abs_tol=1e-9)
