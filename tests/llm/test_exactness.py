"""Cases in which size, scale or odd strings could change a result.

All texts and vectors here are made up for the tests.
"""

import os
import random

import numpy as np

from reviewflow.llm import curve_search, quality_rules, token_files
from reviewflow.llm.vocabulary import byte_level_encoder, word_level_encoder


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_long_vectors_keep_all_their_neighbours(spark):
    vectors = np.random.default_rng(1).standard_normal((400, 64)) * 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = {}
    for r in curve_search.nearest(table, every=20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert got == {i: [j for j in np.argsort(-(vectors @ vectors[i]), kind="stable").tolist() if j != i][:20] for i in range(0, 400, 20)}


def test_repeats_are_counted_exactly_in_a_text_of_a_million_words(spark):
    rng = random.Random(7)
    words = [f"{i:x}" for i in range(1_000_000)]
    rng.shuffle(words)
    words[500_000:500_004] = words[10:14]
    docs = spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")
    found = quality_rules.text_counts(docs).first()
    assert (found["n_words"], found["n_repeat_words"]) == (1_000_000, 8)


def test_names_of_special_tokens_are_read_as_the_plain_tokenizers_do():
    from tokenizers import Tokenizer

    rng = random.Random(1)
    parts = ["<|endoftext|>", "<|startoftext|>", " ", "  ", "\n", "a", "hello", "<|", "É", "x1", "<|endofText|>", "."]
    encoders = [("byte_bpe_50k.json", byte_level_encoder(vocabulary("byte_bpe_50k.tiktoken"))), ("word_bpe_49k.json", word_level_encoder(vocabulary("word_bpe_49k.json")))]
    for name, encode in encoders:
        plain = Tokenizer.from_file(vocabulary(name))
        kind = f"<u{getattr(encode, 'width', 4)}"
        for _ in range(2000):
            text = "".join(rng.choices(parts, k=rng.randint(0, 7)))
            assert np.frombuffer(encode(text), kind).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_files_of_no_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    token_files.write_token_files(none, vocabulary("word_bpe_49k.json"), 2, str(tmp_path / "ids"))
    assert not token_files.read_token_files(spark, str(tmp_path / "ids")).count()
