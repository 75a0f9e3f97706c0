"""Clusters of near-duplicate texts against a brute-force comparison of all pairs."""

import random
from itertools import combinations

from reviewflow.operators import near_duplicates
from reviewflow.operators.iterative import linked_groups


def _alike(a, b):
    if a == b:
        return True
    ga, gb = ({tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in (a, b))
    return bool(ga and gb) and len(ga & gb) >= 0.8 * len(ga | gb)


def _clusters(nodes, linked):
    groups = {n: {n} for n in nodes}
    for a, b in linked:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for n in groups[b]:
                groups[n] = groups[a]
    return {frozenset(g) for g in groups.values() if len(g) > 1}


def test_clusters_match_brute_force(spark):
    # Made-up review texts: random words, copies with a changed last or middle word, exact and short copies.
    rnd = random.Random(7)
    base = [" ".join(f"w{rnd.randrange(400)}" for _ in range(40)) for _ in range(30)]
    texts = {f"P{i}": t for i, t in enumerate(base)}
    texts |= {f"Q{i}": base[i].rsplit(" ", 1)[0] + " changed" for i in range(0, 30, 2)}
    texts |= {f"R{i}": "begun " + base[i] for i in range(0, 30, 4)}
    for i in range(1, 30, 4):
        w = base[i].split(" ")
        w[20] = "edited"
        texts[f"M{i}"] = " ".join(w)
    texts |= {"X": base[3], "S1": "too short", "S2": "too short", "S3": "quite short", "E1": "", "E2": "", "N": None}
    rows = [(k, "R", 1, t) for k, t in texts.items()]
    # A second delivery of one review is not a copy of it.
    df = spark.createDataFrame(rows + [(k, "R", 1, t) for k, _, _, t in rows if k == "P5"],
                               "asin string, reviewerID string, unixReviewTime bigint, reviewText string")
    got = {}
    for r in near_duplicates.near_duplicate_reviews(df).collect():
        got.setdefault((r["cluster_id"], r["cluster_reviews"]), []).append(r["asin"])
    assert all(len(members) == size for (_, size), members in got.items())
    named = {k: t for k, t in texts.items() if t}
    want = _clusters(named, [(a, b) for a, b in combinations(named, 2) if _alike(named[a], named[b])])
    assert {frozenset(m) for m in got.values()} == want


def test_texts_linked_only_through_another_share_a_cluster(spark):
    # Made-up texts: the second is like the first and the third, which are not alike themselves.
    rnd = random.Random(3)
    words = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    rows = []
    for i in range(300):
        first = words(60)
        second = first[:55] + words(5)
        third = words(5) + second[5:]
        a, b, c = (" ".join(t) for t in (first, second, third))
        assert _alike(a, b) and _alike(b, c) and not _alike(a, c)
        rows += [(f"{i}{k}", "R", 1, t) for k, t in zip("abc", (a, b, c))]
    df = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime bigint, reviewText string")
    sizes = near_duplicates.near_duplicate_reviews(df).groupBy("cluster_id").count().collect()
    assert [r["count"] for r in sizes] == [3] * 300


def test_large_families_that_share_phrases_part_in_few_rounds(spark, monkeypatch):
    # Made-up texts: two families of lightly edited copies; each text also shares a phrase of its own with the other family.
    rnd = random.Random(5)
    words = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    cores = words(80), words(80)
    rows = []
    for i in range(1000):
        phrase = words(6)
        rows += [(f"{side}{i}", "R", 1, " ".join(core + phrase)) for side, core in enumerate(cores)]
    # Everything in one bucket is the hardest case, so buckets are made that way here.
    rounds = []
    monkeypatch.setattr(near_duplicates, "_buckets", lambda texts, _: texts.selectExpr("doc", "1L AS bucket"))
    monkeypatch.setattr(near_duplicates, "linked_groups", lambda links: rounds.append(1) or linked_groups(links))
    df = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime bigint, reviewText string")
    sizes = near_duplicates.near_duplicate_reviews(df).groupBy("cluster_id").count().collect()
    assert [r["count"] for r in sizes] == [1000, 1000]
    assert len(rounds) <= 4


def test_many_different_texts_with_a_common_opening(spark):
    # Made-up short texts: a frequent phrase and one word that differs.
    rows = [(f"P{i}", "R", 1, f"this is a great product w{i // 2 if i < 20 else i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "asin string, reviewerID string, unixReviewTime bigint, reviewText string")
    sizes = near_duplicates.near_duplicate_reviews(df).groupBy("cluster_id").count().collect()
    assert [r["count"] for r in sizes] == [2] * 10


def test_no_texts_give_no_clusters(spark):
    df = spark.createDataFrame([("A", "R", 1, None)],
                               "asin string, reviewerID string, unixReviewTime bigint, reviewText string")
    assert near_duplicates.near_duplicate_reviews(df).count() == 0


def test_long_chains_form_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r["node"]: r["group"] for r in linked_groups(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_tables_of_shingles_are_never_sent_whole_through_the_driver(spark):
    # Tables as small as this one are broadcast unless the join forbids it.
    texts = spark.range(200).selectExpr("id AS doc", "transform(sequence(id, id + 40), x -> xxhash64(x)) AS shingles")
    plan = near_duplicates._buckets(texts, 0.8)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
