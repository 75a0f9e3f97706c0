"""The conversation trie, the document manifest and the toxicity scores on small tables with odd rows.

All chats, documents, labels and alterations here are made up for the tests.
"""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewflow.llm import dataset_manifest, toxicity
from reviewflow.llm.conversation_trie import DoubleArray, prefix_trie
from reviewflow.llm.recurrent import Classifier, Scorer, inputs

TURNS = "conv_id bigint, turn bigint, role string, text string, depth string, ends string"
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, proof string, word string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_double_array_leads_every_path_to_its_own_node():
    rng = random.Random(1)
    paths = sorted({tuple(rng.choices(range(12), k=rng.randint(0, 6))) for _ in range(600)})
    trie = DoubleArray([list(p) for p in paths])
    found = {}
    for path in paths:
        node = 0
        for i, turn in enumerate(path):
            after = trie.base[node] + turn
            assert trie.check[after] == node
            assert found.setdefault(path[:i + 1], after) == after
            node = after
    assert len(set(found.values())) == len(found) == (trie.check >= 0).sum()


@pytest.mark.parametrize("shard", [1, 7, 60, 1 << 18])
def test_trie_matches_brute_force(spark, shard):
    rng = random.Random(2)
    chats = {i: [(rng.choice(["user", "assistant", None]), rng.choice(["hi", "yes  please do", "", None])) for _ in range(rng.choice([1, 2, 3, 9]))]
             for i in range(-40, 90)}
    chats |= {i: chats[5] for i in range(1000, 2100)}  # more copies than go into one row of ids
    chats |= {3000: [("user", "hi")] * 300, 3001: []}
    rows = [(i, t if t else None, *turn, "x", "y") for i, turns in chats.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", None, None)], TURNS).repartition(5)
    ids = spark.createDataFrame([(i,) for i in chats], "conv_id bigint")
    nodes, below = {}, {}
    for i, turns_of in chats.items():
        path = tuple((role or "", text or "") for role, text in turns_of)
        for d in range(len(path) + 1):
            nodes.setdefault(path[:d], ([], []))[0].append(i)
        nodes[path][1].append(i)
    children = {}
    for path in nodes:
        if path:
            children.setdefault(path[:-1], []).append(path)
    for path in sorted(nodes, key=len, reverse=True):
        own = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) * (len(nodes[path][0]) - 1) if path else 0
        parts = [below[c] for c in children.get(path, [])]
        below[path] = (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))
    expected = {(min(members), len(path), min(nodes[path[:-1]][0]) if path else None, len(members), len(children.get(path, [])), *below[path],
                 digest(",".join(map(str, sorted(ends))))) for path, (members, ends) in nodes.items()}
    got = [tuple(r) for r in prefix_trie(turns, ids, shard).collect()]
    assert len(got) == len(expected) and set(got) == expected


def tree(nodes):
    """The last node, and what stands left and right on the way there."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, places):
            proof.append((nodes[i - 1], "") if i & 1 else ("", "".join(nodes[i + 1:i + 2])))
        places = [i >> 1 for i in places]
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_matches_brute_force_and_finds_every_change(spark, monkeypatch, levels):
    monkeypatch.setattr(dataset_manifest, "_LEVELS", levels)
    rng = random.Random(3)
    ids = [None, -2**63, 2**63 - 1, -1, 0, 63, 64, *rng.sample(range(-10**12, 10**12), 40), *range(100, 230)]
    rows = [(i, rng.choice(["Zürich 日本", "", None, "a:b"]), rng.choice(["en", "de", "", None, "én"]), "s", k, None, "x") for k, i in enumerate(ids)]
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: digest(*map(field, (r[0], r[3], r[2], r[4], r[1])))
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    own = {lang: tree([leaf(r) for r in groups[lang]]) for lang in order}
    root, upper = tree([own[lang][0] for lang in order])
    expected = {(r[0], r[2]): (leaf(r), own[lang][0], root, proof + above)
                for lang, above in zip(order, upper) for r, proof in zip(groups[lang], own[lang][1])}
    manifest = dataset_manifest.build_manifest(docs)
    got = {(r[0], r[1]): (r["leaf"], r["subroot"], r["root"], [tuple(p) for p in r["proof"]]) for r in manifest.collect()}
    assert got == expected
    altered = docs.withColumn("n_chars", F.col("n_chars") + F.when(F.col("n_chars") % 3 == 0, 1).otherwise(0))
    checked = dataset_manifest.verify(altered.union(docs.limit(1).withColumn("doc_id", F.lit(7))), manifest).collect()
    assert len(checked) == len(rows) + 1
    sound = {(r[0], r[2]): r[4] % 3 > 0 for r in rows}
    assert all(r["verified"] == sound.get((r["doc_id"], r["lang"]), False) for r in checked)


def test_repeated_documents_share_a_node(spark):
    rows = [(1, "a", "en", "s", 1, None, None)] * 2 + [(1, "b", "en", "s", 1, None, None), (2, "c", "en", "s", 1, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    manifest = dataset_manifest.build_manifest(docs)
    assert manifest.count() == 4 and manifest.select("root").distinct().count() == 1
    assert dataset_manifest.verify(docs, manifest).where("verified").count() == 4


def test_slopes_are_those_of_the_network():
    model = Classifier({k: w.astype(np.float64) for k, w in Classifier(seed=1).weights.items()})
    words, places, lengths, share = ["fghij", "abc", "de", "a"], np.array([[0, 1], [2, 3], [3, 0], [1, 0]]), np.array([4, 2]), np.array([1.0, -2.0])
    total = lambda: float(model.windows(model.project(words, True), places, lengths, True) @ share)
    total()
    for name, slope in model.slopes(share).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        table, was = model.weights[name], model.weights[name][at]
        table[at] = was + 1e-3
        more = total()
        table[at] = was - 1e-3
        assert slope[at] == pytest.approx((more - total()) / 2e-3, rel=0.02, abs=1e-4)
        table[at] = was


def test_windows_score_alike_alone_and_together():
    rng = random.Random(4)
    texts = [inputs(" ".join("".join(rng.choices("abcdé", k=rng.randint(1, 30))) for _ in range(n))) for n in (1, 0, 64, 65, 300, 5)]
    model = Classifier(seed=3)
    together = Scorer(model, 500).odds(texts, 32)
    for text, odds in zip(texts, together, strict=True):
        assert np.allclose(odds, Scorer(model).odds([text], 32)[0], atol=1e-4)
    assert [bool(len(o)) for o in together] == [bool(text) for text in texts]


def test_known_words_are_looked_up_without_copying_their_table():
    scorer = Scorer(Classifier(seed=3))
    words = [f"w{i}" for i in range(20_000)]
    first = scorer.odds([words], 32)[0]
    tracemalloc.start()
    again = scorer.odds([words[:64]], 32)[0]
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < scorer.rows.nbytes / 10
    assert again[0] == pytest.approx(first[0], abs=1e-4)


def test_toxic_texts_are_found_anywhere_in_a_text(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["an", "er", "th", "on", "re", "st"], k=rng.randint(1, 3)))
    # "zorgle" and "snarf" stand for insults.
    text = lambda bad, n: " ".join(rng.choice(["zorgle", "snarf"]) if bad and rng.random() < 0.08 else word() for _ in range(n))
    rows = [(i, text(i % 4 == 0, rng.choice([30, 100, 400])), "x") for i in range(900)]
    rows += [(2000, None, "x"), (2001, " \n", "x"), (2002, f"{text(False, 3000)} {text(True, 200)}", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(2000, 1), (5000, 1), (None, None)], "doc_id bigint, toxic int")
    model = toxicity.learn(docs, labels, examples=800, steps=150)
    score = {r[0]: r[1] for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(score[i] >= 0.5) == (i % 4 == 0) for i in range(600, 900)]
    assert sum(right) > 285 and score[2000] == score[2001] == 0.0 and len(score) == len(rows)


def test_empty_tables_give_empty_results(spark):
    turns, docs = spark.createDataFrame([], TURNS), spark.createDataFrame([], DOCS)
    assert not prefix_trie(turns).count()
    manifest = dataset_manifest.build_manifest(docs)
    assert not manifest.count() and not dataset_manifest.verify(docs, manifest).count()
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert not toxicity.score_toxicity(docs, model).count()
