"""Language-model quality: how surprising each document is to a model of trusted text.

The model is an interpolated modified Kneser-Ney model over byte sequences of
lower-cased text, one for each language.  Counts are grouped aggregates; every
probability comes from joins of count tables, from single bytes up to
``ORDER``, for every sequence that the corpus holds.  So the tables grow with
the corpus, and no document needs to be shuffled to be scored: its sequences
look up their probabilities in slices of the finished table that have a fixed
greatest size, one pass for each slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored

ORDER = 5
#: Sequences in a slice of the finished table.
_SLICE = 2_000_000
_PART = 1 << 20
#: Share of bad documents that must be caught for each equal share of good ones lost.
COST = 3
#: One trusted document in so many is kept from the model, to choose the cutoff; steps in which log perplexity is counted.
_HELD_OUT, _STEPS_EACH = 3, 200


def _sequences(text: str | None) -> np.ndarray:
    """Every run of ``ORDER`` bytes of the text as a number."""
    data = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.int64)
    count = max(len(data) - ORDER + 1, 0)
    found = np.zeros(count, np.int64)
    for i in range(ORDER):
        found = (found << 8) | data[i:i + count]
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of some documents at a time, with how often all and trusted ones hold them."""
    def rows(lang: str, good: bool, found: list[np.ndarray]) -> pa.RecordBatch:
        gram, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram), pa.array(n if good else n * 0)],
                               ["lang", "gram", "n"])

    held: dict[tuple[str, bool], list[np.ndarray]] = {}
    size: dict[tuple[str, bool], int] = {}
    for batch in batches:
        for lang, good, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            key = (lang, good)
            held.setdefault(key, []).append(_sequences(text.as_py()))
            size[key] = size.get(key, 0) + len(held[key][-1])
            if size[key] > _PART * 4:
                yield rows(*key, held.pop(key))
                del size[key]
    for key, found in held.items():
        yield rows(*key, found)


def _discounts(grams: DataFrame) -> DataFrame:
    """The model's three discounts for each language, from how many sequences occur once to four times."""
    rows = grams.groupBy("lang").agg(*[F.greatest(F.count_if(F.col("n") == i), F.lit(1)).alias(f"n{i}") for i in (1, 2, 3, 4)])
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    one = lambda i: F.least(F.greatest(i - (i + 1) * y * F.col(f"n{i + 1}") / F.col(f"n{i}"), F.lit(0.1)), F.lit(i - 0.1))
    return rows.select("lang", *[one(i).alias(f"d{i}") for i in (1, 2, 3)])


def sequence_probabilities(counts: DataFrame) -> DataFrame:
    """``(lang, gram, p)`` for every row of ``counts(lang, gram, n)``: the chance of the last byte after the others."""
    seen, needed = [counts.where("n > 0")], [counts.select("lang", "gram")]
    for length in range(ORDER - 1, 0, -1):
        tail = F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("gram")
        seen.append(stored(seen[-1].groupBy("lang", tail).agg(F.count(F.lit(1)).alias("n")), "perplexity"))
        needed.append(needed[-1].select("lang", tail).distinct())
    lower = None
    for length, (grams, wanted) in enumerate(zip(reversed(seen), reversed(needed)), 1):
        d = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        grams = grams.join(_discounts(grams), "lang").select(
            "lang", "gram", "n", F.shiftright("gram", 8).alias("before"), d.alias("d"))
        contexts = grams.groupBy("lang", "before").agg(F.sum("n").alias("total"), F.sum("d").alias("freed"))
        rows = (wanted.withColumn("before", F.shiftright("gram", 8))
                .join(grams.select("lang", "gram", "n", "d"), ["lang", "gram"], "left")
                .join(contexts, ["lang", "before"], "left"))
        shorter = F.lit(1 / 256)
        if lower is not None:
            rows = rows.withColumn("tail", F.col("gram").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1)))
            rows = rows.join(lower.select("lang", F.col("gram").alias("tail"), F.col("p").alias("shorter")), ["lang", "tail"])
            shorter = F.col("shorter")
        own = F.coalesce((F.col("n") - F.col("d")) / F.col("total"), F.lit(0.0))
        lower = stored(rows.select("lang", "gram", (own + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * shorter)
                                   .alias("p")), "perplexity")
    return lower


def _scored(docs: DataFrame, table: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """For each row of ``docs(row, lang, text)`` the sum of log p over the sequences in ``table``, and their number."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros(len(batch)), np.zeros(len(batch), np.int64)
            for i, (lang, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
                if lang in shared.value:
                    grams, logs = shared.value[lang]
                    found = _sequences(text.as_py())
                    place = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
                    hit = grams[place] == found
                    total[i], n[i] = logs[place[hit]].sum(), np.count_nonzero(hit)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(total), pa.array(n)],
                                  ["doc_id", "lang", "total", "n"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "lang", "text").mapInArrow(run, f"doc_id {kind}, lang string, total double, n bigint")


def _cutoffs(labelled: DataFrame) -> DataFrame:
    """``(lang, best)``: the perplexity above which most bad documents are caught for the good ones lost.

    ``labelled`` has ``lang, good, perplexity``.  The share of bad documents
    caught, less ``COST`` times the share of good ones lost, is greatest there.
    Languages without documents of both kinds get no row.
    """
    step = F.ceil(F.log("perplexity") * _STEPS_EACH).alias("step")
    tally = (labelled.where("perplexity IS NOT NULL").groupBy("lang", step)
             .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    share = lambda kind: f"1 - sum({kind}) OVER (PARTITION BY lang ORDER BY step) / nullif(sum({kind}) OVER (PARTITION BY lang), 0)"
    gains = tally.select("lang", "step", F.expr(f"{share('bad')} - {COST} * ({share('good')})").alias("gain"),
                         F.expr("least(sum(good) OVER (PARTITION BY lang), sum(bad) OVER (PARTITION BY lang))").alias("fewest"))
    best = gains.where("fewest > 0").groupBy("lang").agg(F.max_by("step", F.struct("gain", "step")).alias("step"))
    return best.select("lang", F.exp(F.col("step") / _STEPS_EACH).alias("best"))


def judge_by_perplexity(docs: DataFrame, trusted: DataFrame, bad: DataFrame | None = None,
                        quantile: float = 0.999) -> DataFrame:
    """``(doc_id, lang, n_sequences, perplexity, kept)``, one row for each id of ``docs(doc_id, lang, text)``.

    ``trusted`` holds the ids of the documents to learn from, ``bad`` those of
    documents to catch; an id in both is bad.  Some trusted documents are kept
    from the model and choose, with the bad ones, the highest perplexity that
    is kept in each language.  In a language without known bad documents, that
    is the given quantile of the trusted ones.  Texts of fewer than ``ORDER`` bytes have no perplexity and are
    kept, as are all documents of a language without trusted ones.  A null
    language is one of its own; rows that share an id are judged as one.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), "text")
    known, learnt = trusted.select("doc_id").distinct().withColumn("good", F.lit(True)), F.lit(True)
    if bad is not None:
        known = known.union(bad.select("doc_id", F.lit(False))).groupBy("doc_id").agg(F.min("good").alias("good"))
        learnt = F.col("good") & (F.pmod(F.xxhash64("doc_id"), F.lit(_HELD_OUT)) > 0)
    # A hash join never sorts the texts, and moves them the same way whatever the number of trusted documents.
    marked = texts.join(known.where(learnt).hint("shuffle_hash"), "doc_id", "left").select("lang", F.coalesce("good", F.lit(False)).alias("good"), "text")
    counts = marked.mapInArrow(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = sequence_probabilities(stored(counts, "perplexity"))
    slices = -(-table.count() // _SLICE)
    parts = []
    for i in range(slices):
        rows = table.where(F.pmod(F.xxhash64("gram"), F.lit(slices)) == i).select("lang", "gram", F.ln("p").alias("log"))
        rows = rows.toArrow().sort_by([("lang", "ascending"), ("gram", "ascending")])
        lang = rows["lang"].to_numpy()
        gram, log = rows["gram"].to_numpy(), rows["log"].to_numpy().astype(np.float32)
        cuts = np.append(np.flatnonzero(np.append(True, lang[1:] != lang[:-1])), len(lang)).tolist() if len(lang) else []
        parts.append(_scored(texts, {lang[a]: (gram[a:b], log[a:b]) for a, b in zip(cuts, cuts[1:])}))
    if not parts:
        parts = [_scored(texts, {})]
    total = parts[0]
    for part in parts[1:]:
        total = total.union(part)
    scores = stored(total.groupBy("doc_id", "lang").agg(F.sum("total").alias("total"), F.sum("n").alias("n_sequences"))
                    .withColumn("perplexity", F.when(F.col("n_sequences") > 0, F.exp(-F.col("total") / F.col("n_sequences")))),
                    "perplexity")
    labelled = scores.join(known, "doc_id").withColumn("learnt", learnt)
    limits = (labelled.where("good").groupBy("lang")
              .agg(F.percentile_approx("perplexity", quantile, 100000).alias("most"), F.max("learnt").alias("learnt")).where("learnt"))
    if bad is not None:
        limits = limits.join(_cutoffs(labelled.where(~F.col("learnt"))), "lang", "left").withColumn("most", F.coalesce("best", "most"))
    limits = limits.select("lang", "most")
    return scores.join(limits, "lang", "left").select(
        "doc_id", "lang", "n_sequences", "perplexity",
        F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(True)).alias("kept"))
