"""Graph components and bias estimates against brute-force versions."""

import numpy as np

from reviewflow.operators import iterative


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "asin string, reviewerID string")


def _components_brute(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, r in pairs:
        if a and r:
            ra, rr = find(("a", a)), find(("r", r))
            if ra != rr:
                parent[ra] = rr
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        asins = sorted(n[1] for n in members if n[0] == "a")
        revs = [n for n in members if n[0] == "r"]
        for a in asins:
            out[a] = (asins[0], len(asins), len(revs))
    return out


def test_components_match_union_find(spark):
    # A chain (long path), a star, an isolated pair, and rows with empty keys.
    pairs = [("P9", "U1"), ("P8", "U1"), ("P8", "U2"), ("P7", "U2"), ("P7", "U3"), ("P1", "U3"),
             ("Q1", "V1"), ("Q2", "V1"), ("Q3", "V1"), ("R1", "W1"), ("R1", "W1"), (None, "U1"), ("", "U9"),
             ("P9", None)]
    got = {r["asin"]: (r["component"], r["products"], r["reviewers"])
           for r in iterative.reviewer_product_components(_edges(spark, pairs)).collect()}
    assert got == _components_brute(pairs)


def test_bias_estimates_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(f"P{rng.integers(6)}", f"U{rng.integers(9)}", int(rng.integers(1, 6))) for _ in range(120)]
    rows += [("P0", "U0", 9), ("", "U1", 3)]
    df = spark.createDataFrame(rows, "asin string, reviewerID string, rating int")
    got = {r["asin"]: (r["reviews"], r["raw_mean"], r["adjusted"])
           for r in iterative.reviewer_bias_adjusted_ratings(df).collect()}
    valid = [(a, u, r) for a, u, r in rows if a and u and 1 <= r <= 5]
    mu = np.mean([r for _, _, r in valid])
    items = sorted({a for a, _, _ in valid})
    users = sorted({u for _, u, _ in valid})
    bu = {u: 0.0 for u in users}
    bi = {}
    for _ in range(10):
        bi = {i: sum(r - mu - bu[u] for a, u, r in valid if a == i) / (10 + sum(1 for a, _, _ in valid if a == i))
              for i in items}
        bu = {x: sum(r - mu - bi[a] for a, u, r in valid if u == x) / (10 + sum(1 for _, u, _ in valid if u == x))
              for x in users}
    for i in items:
        rs = [r for a, _, r in valid if a == i]
        n, raw, adj = got[i]
        assert n == len(rs)
        assert abs(raw - np.mean(rs)) < 1e-9
        assert abs(adj - (mu + bi[i])) < 1e-9
