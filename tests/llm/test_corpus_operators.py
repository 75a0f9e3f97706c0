"""Corpus operators on small tables with odd rows, against brute force, round trips and held-out labels.

All texts, credentials and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
from array import array

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from reviewflow.llm import (
    curve_search,
    merge_dropout,
    packing,
    perplexity,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    token_files,
    url_templates,
)
from reviewflow.llm.components import connected_components
from reviewflow.llm.suffix_array import suffix_order

SCHEMA = "doc_id bigint, text string, lang string, n_chars bigint, spans string"


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared = text(30)
    long = text(6000)
    texts = [text(80), None, "", " ", "\n\n", "one", f"{text(40)}\n{shared} {text(20)}", f"{shared} {text(60)}", long, long,
             long[:900] + " changed " + long[900:], "a  b \t c\n d", "日本語 テキスト ▁ 😀", text(70), "ΟΔΟΣ İstanbul e\u0301Σ. don't"]
    made = [(i, t, "en" if i % 3 else None, len(t or ""), "x") for i, t in enumerate(texts)]
    return [*made, made[0], (None, text(10), "en", 1, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("letters", [2, 5, 250])
def test_suffix_order_is_that_of_the_suffixes(letters):
    text = np.random.default_rng(1).integers(0, letters, 900).astype(np.uint8)
    raw = text.tobytes()
    assert suffix_order(text, 1000).tolist() == sorted(range(900), key=lambda i: raw[i:])


@pytest.mark.parametrize("widespread", [1000, 0])
def test_repeated_bytes_match_brute_force(docs, rows, widespread):
    size, first = repeated_passages.WINDOW, {}
    known = [(float("inf") if r[0] is None else r[0], (r[1] or "").encode()) for r in rows]
    for i, text in sorted(known, key=lambda r: r[0]):
        for at in range(len(text) - size + 1):
            first.setdefault(text[at:at + size], i)
    expected = []
    for (i, text), row in zip(known, rows):
        gone = bytearray(len(text))
        for at in range(len(text) - size + 1):
            if first[text[at:at + size]] < i:
                gone[at:at + size] = b"\1" * size
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.append((row[0], len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in repeated_passages.repeated_bytes(docs, widespread).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_rows_between_blocks_and_buckets_stay_few():
    assert all(repeated_passages._bucket_count(n) * 4 <= n + 3 for n in (200, 2500, 12500))
    assert [repeated_passages._bucket_count(n) for n in (0, 1, 40)] == [1, 2, 32]


def test_windows_are_matched_alike_in_one_suffix_array_and_in_many(monkeypatch):
    draw = np.random.default_rng(3)
    pieces = [draw.integers(97, 123, repeated_passages.WINDOW + 9).astype(np.uint8).tobytes() for _ in range(40)]
    rows = []
    for block in range(3):
        own = draw.permutation(40)[:30]
        column = lambda values, kind: np.array(values, kind).tobytes()
        rows.append({"bucket": 0, "block": block, "pieces": zstandard.compress(b"".join(pieces[i] for i in own)),
                     "counts": zstandard.compress(column([10] * 30, "<u4")), "slots": column(own * 6, np.uint8),
                     "ids": column(own + 100 * block, np.int64)})
    sent = pa.Table.from_pylist(rows)
    whole = repeated_passages._match(sent).to_pylist()
    monkeypatch.setattr(repeated_passages, "_SORTED", 300)
    parted = repeated_passages._match(sent).to_pylist()
    assert [zstandard.decompress(r["earliest"]) for r in whole] == [zstandard.decompress(r["earliest"]) for r in parted]
    assert np.frombuffer(zstandard.decompress(parted[0]["earliest"]), np.int64).max() < 100


def test_cleaned_texts_keep_rows_columns_and_whole_characters(docs, rows):
    found = repeated_passages.without_repeats(docs)
    assert found.columns == docs.columns and found.count() == len(rows)
    assert not found.where("text LIKE '%�%' OR n_chars <> length(text)").count()
    assert found.where("doc_id = 9").first()["text"] == ""


def test_nearest_neighbours_are_the_true_ones(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((300, 8)).round(2)
    vectors[50:90] = vectors[3]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (420, [0.0] * 8), (440, [float("nan")] + [1.0] * 7), (460, [None] + [1.0] * 7), (480, [1.0]), (None, [1.0] * 8)]
    found = curve_search.nearest(spark.createDataFrame(table + odd, "vec_id bigint, embedding array<double>"), every=20, k=5)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for i in range(0, 300, 20):
        score = (vectors[i] * vectors).sum(axis=1)
        assert got.pop(i) == sorted(set(range(300)) - {i}, key=lambda j: (-score[j], j))[:5]
    assert not got


def test_quality_counts_match_brute_force(docs, rows):
    for r in quality_rules.text_counts(docs.select("doc_id", "text")).where("doc_id IS NOT NULL").collect():
        text = rows[r["doc_id"]][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 500 else None
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert twice is None or r["n_repeat_words"] == len(twice)


def test_cutoffs_reject_marked_junk_and_keep_good_texts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = [(i, " ".join(word() + ("#" if i % 4 == 0 else "") for _ in range(60)), "en") for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    labels = docs.select("doc_id", F.expr("CAST(doc_id % 4 > 0 AS INT)").alias("quality"))
    kept = quality_rules.judge_quality(docs, labels).where("kept").select("doc_id").collect()
    assert sorted(r[0] for r in kept) == [i for i in range(3000) if i % 4]
    without = quality_rules.judge_quality(docs, labels.limit(0))
    assert without.where("kept").count() == 3000


def test_packing_is_gapless_and_encodes_like_the_plain_tokenizer(docs, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = packing.pack_documents(docs.where("doc_id > 0"), vocabulary("byte_bpe_50k.tiktoken"), 256).collect()
    ids, filled = {}, {}
    for r in sorted(found, key=lambda r: (r["doc_id"], r["start"])):
        own = ids.setdefault(r["doc_id"], [])
        assert r["start"] == len(own)
        own += np.frombuffer(r["ids"], "<u4").tolist()
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256
    assert ids == {r[0]: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows if r[0]}


def test_cuts_cost_no_more_than_any_others():
    rng = random.Random(4)
    for _ in range(50):
        places = np.array([0, *np.cumsum([rng.randint(1, 9) for _ in range(9)])])
        penalty = np.array([rng.randint(0, 5) for _ in places])

        def price(cuts):
            at, total = 0, 0
            for j in cuts:
                size = places[j] - places[at]
                if size > 16:
                    return float("inf")
                total += penalty[j] + packing._SEQUENCE + (0 if size & (size - 1) == 0 else 16 - size)
                at = j
            return total

        every = [[j for j in range(1, 9) if bits >> j & 1] + [9] for bits in range(0, 512, 2)]
        assert price(packing.choose_cuts(places, penalty, 16)) == min(map(price, every))


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    path = str(tmp_path / "ids")
    token_files.write_token_files(docs, vocabulary("word_bpe_49k.json"), 2, path)
    at = 0
    texts = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    for r, row in zip(token_files.read_token_files(spark, path).orderBy("start").collect(), texts, strict=True):
        ids = [*plain.encode(row[1] or "", add_special_tokens=False).ids, 2]
        assert (r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (row[0], at, ids)
        at += len(ids)


def test_elias_fano_selects_every_value():
    for top in (0, 1, 50, 10**6):
        values = np.sort(np.random.default_rng(top).integers(0, top + 1, 500))
        assert token_files.EliasFano.of(values).select(np.arange(500)).tolist() == values.tolist()


def test_secrets_are_found_where_they_stand(spark):
    key = "AKIA" + "Q7" * 8
    texts = ["é token = 'abcdefgh12345' end", f"x {key} y", "secret: token = ABCDEFGHIJKLMNOP", "0123456789abcdef", None, "token=short"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    got = {r[0]: r[1] for r in secret_scan.find_secrets(docs).select("row.doc_id", secret_scan.listed("spans")).collect()}
    assert got == {0: "assign:2:24", 1: "access:2:22", 2: "", 3: "hex:0:16", 4: "", 5: ""}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert clean[0] == "é [SECRET]' end" and clean[4] is None and clean[5] == "token=short"


def test_random_tokens_stand_out_from_long_words(spark):
    rng = random.Random(6)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    word = lambda: "".join(rng.choice(["the", "ing", "tion", "ere", "and"]) for _ in range(rng.randint(9, 15)))
    texts = [f"{word()} {word()}" + (" " + "".join(rng.choices(letters, k=40)) if i % 5 == 0 else "") for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = secret_scan.find_secrets(docs).where("size(spans) > 0").select("row.doc_id").collect()
    hits = {r[0] for r in found}
    assert all(i % 5 == 0 for i in hits) and len(hits) > 200


@pytest.mark.parametrize("count", [40, 1500])
def test_random_tokens_stand_out_among_short_words(spark, count):
    rng = random.Random(9)
    # Made-up keys of 40 characters, with no keyword before them, and made-up names that are long but not random.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = "the handle broke after three weeks of light use and nobody answered my letters about getting another one".split()
    text = lambda n: " ".join(rng.choices(words, k=n))
    extra = lambda i: ["".join(rng.choices(letters, k=40)), "_".join(rng.choices(words, k=9)), ""][min(i % 10, 2)]
    docs = spark.createDataFrame([(i, f"{text(30)} {extra(i)} {text(20)}") for i in range(count)], "doc_id bigint, text string")
    found = secret_scan.find_secrets(docs).where("size(spans) > 0").select("row.doc_id", "spans").collect()
    assert sorted(r[0] for r in found) == list(range(0, count, 10))
    assert all(s["end"] - s["start"] == 40 and s["kind"] == "random" for r in found for s in r["spans"])


def test_ordinary_words_of_whole_texts_are_counted(spark):
    rng = random.Random(4)
    words = ["the", "Handle", "broke", "after", "three", "weeks", "feed", "a"]
    # Made-up tokens that aren't ordinary words.
    texts = [" ".join(rng.choices([*words, "x9", "USB", "é", "light_use"], k=k)) for k in (0, 3, 40, 900)] + [None, "feed " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    pieces = []
    for text in texts:
        run = "".join(w for w in (text or "").split() if w in words)
        pieces += [run[at:at + n] for n in (20, 24, 32, 48, 96) for at in range(0, len(run) - n + 1, n)]
    tokens = spark.createDataFrame([([(0, 1, piece)],) for piece in pieces], "tokens array<struct<start: bigint, end: bigint, text: string>>")
    expected = secret_scan._scored(tokens).selectExpr("inline(tokens)").groupBy("band", "step").count().collect()
    got = secret_scan.ordinary_text(docs).groupBy("band", "step").agg(F.sum("texts")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected)) and len(pieces) > 300


def test_secrets_are_found_without_python_workers(spark):
    # Made-up text; its capitals repeat within a piece, and some pieces hold only letters from a to f.
    texts = ["Anna And Adam Ate All Apples " * 9, "Faded facade " * 12, "decade " * 40, "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    for found in (secret_scan.ordinary_text(docs), secret_scan.redact(docs)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "InArrow" not in plan and "InPandas" not in plan and "Python" not in plan
    runs = ["".join((t or "").split()) for t in texts]
    pieces = [run[at:at + n] for run in runs for n in (20, 24, 32, 48, 96) for at in range(0, len(run) - n + 1, n)]
    tokens = spark.createDataFrame([([(0, 1, piece)],) for piece in pieces], "tokens array<struct<start: bigint, end: bigint, text: string>>")
    expected = secret_scan._scored(tokens).selectExpr("inline(tokens)").groupBy("band", "step").count().collect()
    assert sorted(map(tuple, secret_scan.ordinary_text(docs).collect())) == sorted(map(tuple, expected))


def test_merge_dropout_restores_texts_and_varies(docs, rows):
    from sentencepiece import SentencePieceProcessor

    model = vocabulary("piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=model)
    whole = merge_dropout.encode_with_dropout(docs.where("doc_id <> 12"), model, dropout=0.0)
    assert all(r["ids"] == plain.encode(rows[r["doc_id"]][1] or "") for r in whole.collect())
    one, two = (merge_dropout.encode_with_dropout(docs, model, 0.3, seed).orderBy("doc_id").collect() for seed in (1, 2))
    assert all(r["restored"] for r in one + two) and one != two


def test_every_occurrence_of_a_word_is_split_anew():
    pieces = merge_dropout.Pieces(vocabulary("piece_bpe_32k.model"))
    encode = merge_dropout.dropout_encoder(pieces, 0.1)
    for word in ("international", "internationalisation-of-everything"):
        ids = encode([" ".join([word] * 4000)], [5]).flat.tolist()
        assert pieces.decode(ids) == " ".join([word] * 4000)
        splits = "".join(chr(i) if i < 0xD800 else "?" for i in ids).split(chr(pieces.ids["▁"]))
        assert len(set(splits)) > 20
    # A word with one possible merge is split in a tenth of its places.
    pieces.ids = {piece: i for piece, i in pieces.ids.items() if piece in ("▁", "a", "▁a")}
    ids = merge_dropout.dropout_encoder(pieces, 0.1)([" ".join("a" * 20000)], [5]).flat
    assert 1800 < (ids == pieces.ids["a"]).sum() < 2200


def test_words_merged_together_are_merged_like_single_ones():
    rng = random.Random(12)
    pieces = merge_dropout.Pieces(vocabulary("piece_bpe_32k.model"))
    words = ["▁" + "".join(rng.choices(["th", "e", "in", "g", "tion", ",", "1"], k=rng.randint(0, 8)))[:20] for _ in range(3000)]
    draws = np.array([rng.getrandbits(63) & rng.getrandbits(63) & rng.getrandbits(63) for _ in words], np.uint64)
    letters = merge_dropout._Runs.of([array("i", [pieces.ids[c] for c in word]) for word in words])
    found, steps = merge_dropout._Merger(pieces).merge(letters, draws)
    for i, (word, draw, taken) in enumerate(zip(words, draws.tolist(), steps)):
        asked = iter(range(64))
        assert pieces.split(word, lambda: draw >> next(asked) & 1) == found.take(slice(i, i + 1)).tolist()
        assert next(asked) == taken


def test_near_duplicates_match_brute_force(docs, rows):
    marks = [simhash.fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = simhash.near_duplicates(docs)
    for r in found.where("doc_id IS NOT NULL").collect():
        assert r["component_id"] == rows[group[r["doc_id"]]][0]
        assert r["fingerprint"] % 2**64 == marks[r["doc_id"]]
    assert found.count() == len(rows)


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert connected_components(links).where("root = 0").count() == 201


def test_urls_follow_the_longest_rule_then_their_neighbours(spark):
    rules = [("allow", "org/"), ("block", "a.org/x"), ("block", "bad.net/1")]
    urls = ["http://A.org/xy?z", "https://b.a.org/y#x", "no scheme", None, "http://org", "http://other.com/p/1", "ftp://bad.net/2/7"]
    urls += [f"http://bad.net/1{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r[0]: tuple(r)[1:] for r in url_templates.judge_urls(pages, rules).collect()}
    assert got[0] == ("a.org", "/xy", "a.org/x", "block") and got[1] == ("b.a.org", "/y", "org/", "allow")
    assert got[2][:3] == got[3][:3] == ("", "", None) and got[4][:3] == ("org", "", None)
    assert got[6] == ("bad.net", "/2/7", None, "block") and len(got) == len(urls)


def test_perplexity_tells_noise_from_language(spark):
    rng = random.Random(8)
    text = lambda: " ".join(rng.choice(["the", "river", "runs", "over", "old", "stones"]) for _ in range(60))
    noise = lambda: "".join(rng.choices("qxzjkvw ", k=300))
    made = [(i, "en", noise() if i % 10 == 0 else text()) for i in range(400)] + [(400, None, None), (401, "fr", "abcdef")]
    docs = spark.createDataFrame(made, "doc_id bigint, lang string, text string")
    found = perplexity.judge_by_perplexity(docs, docs.where("doc_id % 10 > 0 AND doc_id < 200"))
    kept = {r["doc_id"]: r["kept"] for r in found.collect()}
    assert not any(kept[i] for i in range(200, 400, 10)) and kept[400] and kept[401]
    assert sum(kept[i] for i in range(200, 400) if i % 10) > 160


def test_one_strange_trusted_text_does_not_let_bad_ones_pass(spark):
    rng = random.Random(11)
    # Made-up texts: every tenth is half noise and known to be bad; two trusted ones are nothing but noise.
    word = lambda: rng.choice(["the", "river", "runs", "over", "old", "stones"])
    noise = lambda: "".join(rng.choices("qxzjkvw", k=5))
    text = lambda i: " ".join(noise() if i in (3, 4) or i % 10 == 0 and rng.random() < 0.5 else word() for _ in range(60))
    docs = spark.createDataFrame([(i, "en", text(i)) for i in range(600)], "doc_id bigint, lang string, text string")
    labelled = docs.where("doc_id < 400")
    found = perplexity.judge_by_perplexity(docs, labelled.where("doc_id % 10 > 0"), labelled.where("doc_id % 10 = 0"))
    kept = {r["doc_id"]: r["kept"] for r in found.collect()}
    assert not any(kept[i] for i in range(400, 600, 10))
    assert sum(kept[i] for i in range(400, 600) if i % 10) > 170


def test_empty_tables_give_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for found in (repeated_passages.repeated_bytes(none), quality_rules.judge_quality(none, labels), secret_scan.redact(none),
                  simhash.one_of_each(none), perplexity.judge_by_perplexity(none, labels),
                  packing.pack_documents(none, vocabulary("byte_bpe_50k.tiktoken")),
                  merge_dropout.encode_with_dropout(none, vocabulary("piece_bpe_32k.model")),
                  curve_search.nearest(spark.createDataFrame([], "vec_id bigint, embedding array<float>"), 20),
                  url_templates.judge_urls(spark.createDataFrame([], "page_id bigint, url string"), [("allow", "org/")])):
        assert found.count() == 0
