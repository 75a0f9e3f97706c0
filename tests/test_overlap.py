"""Pairs with two things in common, against all pairs, with hot products and reviewers."""

import random
from itertools import combinations

import pytest

from reviewflow.operators import overlap
from reviewflow.operators.ranking import numbered
from reviewflow.operators.sampling import stratified_sample


@pytest.mark.parametrize("band", [None, 10])
@pytest.mark.parametrize("block", [3, 512])
def test_pairs_match_all_pairs(spark, monkeypatch, band, block):
    monkeypatch.setattr(overlap, "BLOCK", block)
    rng = random.Random(block)
    # Thing 0 belongs to nearly everyone, thing 1 to half.
    rows = [(m, t, rng.randint(-40, 40)) for m in range(40) for t in range(30) for _ in range(2)
            if rng.random() < {0: 0.9, 1: 0.5}.get(t, 0.06)]
    expected = []
    for a, b in combinations(range(40), 2):
        shared = {t for m, t, at in rows if m == a for n, u, then in rows if n == b and t == u and (band is None or abs(at - then) <= band)}
        if len(shared) > 1:
            expected.append((a, b, len(shared)))
    links = spark.createDataFrame([*rows, (None, 1, 1), (1, None, 1)], "member int, thing int, at long")
    assert sorted(map(tuple, overlap.pairs_with_two_in_common(links, band).collect())) == expected and expected


def test_rows_are_numbered_without_gaps(spark):
    rows = [(i * 7 % 1000, None if i == 5 else f"{i * 7 % 1000:04}") for i in range(1000)]
    found = numbered(spark.createDataFrame(rows, "i int, name string").repartition(7), "name").orderBy("number").collect()
    assert [r["number"] for r in found] == list(range(1, 1001))
    assert found[0]["name"] is None and [r["name"] for r in found[1:]] == sorted(name for _, name in rows if name)


@pytest.mark.parametrize("spare", [5, -50])
def test_every_product_is_sampled_however_few_candidates_it_has(spark, spare):
    rows = [(f"P{i % 5}" if i % 5 else None, i) for i in range(2000)]
    sample = stratified_sample(spark.createDataFrame(rows, "asin string, i int"), fraction=0.01, spare=spare).collect()
    assert {p: sum(r["asin"] == p for r in sample) for p in (None, "P1", "P2", "P3", "P4")} == dict.fromkeys((None, "P1", "P2", "P3", "P4"), 4)
