"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Every document gets a few counts.  Ratios of them are rules: the higher, the
worse.  Half of the labelled documents propose cutoffs for each stratum, from
eager to cautious; the other half, which had no part in that, tests them.  A
set of cutoffs is used only if an exact binomial bound, corrected for all sets
and strata tested, shows that it rejects at most ``alpha`` of the good
documents of its stratum.  All steps are built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
#: Good documents that one caught bad document may cost where cutoffs are proposed, eager first.
COSTS = (3, 10, 30, 100)
#: Steps in which each ratio is counted.
STEPS = 200
_BLANK = r"[ \t-\r]+"


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Three-word windows are compared by 64-bit hashes, sorted with their
    positions wherever a text has any two that are equal.
    A null text counts as empty.
    """
    keep = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(*keep, body.alias("_t")).withColumn("_w", F.array_remove(F.split("_t", _BLANK), ""))
    lines = F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    rows = rows.select(*keep, "_w", F.size("_w").cast("long").alias("n_words"),
                       F.char_length(F.array_join("_w", "")).cast("long").alias("word_chars"),
                       F.regexp_count("_t", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("_l"))
    hashed = F.expr("slice(transform(_w, (w, i) -> xxhash64(w, get(_w, i + 1), get(_w, i + 2))), 1,"
                    " greatest(size(_w) - 2, 0))")
    rows = rows.select(*keep, "n_words", "word_chars", "n_symbols",
                       (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
                       hashed.alias("_g"))
    placed = F.expr("CASE WHEN size(array_distinct(_g)) < size(_g) THEN"
                    " sort_array(transform(_g, (h, i) -> named_struct('h', h, 'i', CAST(i AS BIGINT)))) END")
    rows = rows.withColumn("_h", placed)
    found = F.expr("sort_array(transform(filter(_h, (x, i) -> x.h = get(_h, i + 1).h or x.h = get(_h, i - 1).h), x -> x.i))")
    rows = rows.withColumn("_p", F.coalesce(found, F.expr("CAST(array() AS array<bigint>)")))
    covered = F.expr("aggregate(_p, named_struct('n', 0L, 'end', 0L), (s, p) -> named_struct("
                     "'n', s.n + 3 - greatest(s.end - p, 0L), 'end', p + 3), s -> s.n)")
    return rows.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _rules() -> Column:
    """Each rule's ratio as a step number from 0 to STEPS."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    ratios = {"symbols": F.col("n_symbols") / chars, "repeats": F.col("n_repeat_words") / words,
              "lines": 10 * F.col("n_dup_lines") / words, "long_words": F.col("word_chars") / words / 40,
              "short_words": 1 / (chars / words)}
    return F.array(*[F.struct(F.lit(k).alias("rule"), F.floor(F.least(v, F.lit(1.0)) * STEPS).cast("int").alias("step"))
                     for k, v in ratios.items()])


def _binomial_tail(k: str, n: str, p: float) -> Column:
    """P(X <= k) for n draws of chance p, summed exactly in logarithms."""
    step = f"ln(({n} - i + 1) / i) + ln({p}D / (1 - {p}D))"
    terms = f"transform(sequence(1L, {k} + 1), i -> {step})"
    return F.expr(f"""aggregate(slice({terms}, 1, CAST({k} AS INT)),
        named_struct('log', {n} * ln(1 - {p}D), 'total', exp({n} * ln(1 - {p}D))),
        (s, x) -> named_struct('log', s.log + x, 'total', s.total + exp(s.log + x)), s -> s.total)""")


def controlled_cutoffs(labelled: DataFrame, alpha: float = 0.01, delta: float = 0.05) -> DataFrame:
    """``(stratum, cuts)``: for each stratum the most eager cutoffs proven to be safe.

    ``labelled`` has ``doc_id, stratum, good, rules``.  With probability
    ``1 - delta`` no stratum's cutoffs reject more than ``alpha`` of its good
    documents.  Strata with too few labels to prove anything get no row.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    steps = labelled.where(half == 0).select("stratum", "good", F.inline("rules"))
    tally = (steps.groupBy("stratum", "rule", "step")
             .agg(F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad")))
    above = "OVER (PARTITION BY stratum, rule ORDER BY step DESC)"
    tally = tally.select("stratum", "rule", "step", F.expr(f"sum(good) {above}").alias("good"),
                         F.expr(f"sum(bad) {above}").alias("bad"))
    gains = tally.select("*", F.explode(F.array(*map(F.lit, COSTS))).alias("cost"))
    gains = gains.withColumn("gain", F.col("bad") - F.col("cost") * F.col("good")).where("gain > 0")
    cuts = (gains.groupBy("stratum", "cost", "rule").agg(F.max_by("step", F.struct("gain", "step")).alias("step"))
            .groupBy("stratum", "cost").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cuts")))
    good = labelled.where((half == 1) & F.col("good")).join(cuts, "stratum")
    tested = good.groupBy("stratum", "cost").agg(F.count(F.lit(1)).alias("n"), F.count_if(rejected()).alias("k"))
    tests = tested.agg(F.greatest(F.count(F.lit(1)), F.lit(1)).alias("tests"))
    safe = (tested.crossJoin(F.broadcast(tests)).where(F.col("k") <= alpha * F.col("n"))
            .where(_binomial_tail("k", "n", alpha) <= delta / F.col("tests")))
    chosen = safe.groupBy("stratum").agg(F.min("cost").alias("cost"))
    return chosen.join(cuts, ["stratum", "cost"]).select("stratum", "cuts")


def rejected() -> Column:
    """Whether any of a row's ``rules`` reaches its cutoff in ``cuts``; never without cutoffs."""
    return F.coalesce(F.exists("rules", lambda r: F.coalesce(r["step"] >= F.try_element_at("cuts", r["rule"]),
                                                             F.lit(False))), F.lit(False)) & F.col("cuts").isNotNull()


def _judged(docs: DataFrame, labels: DataFrame, keep: list[str], stratum: str, alpha: float, delta: float) -> DataFrame:
    rows = docs.select(F.struct(*keep).alias("row"), "doc_id", "text",
                       F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    counts = stored(text_counts(rows), "quality-counts").withColumn("rules", _rules())
    marked = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).alias("good"))
    tried = counts.where(~base_failed()).select("doc_id", "stratum", "rules").join(marked, "doc_id")
    cuts = stored(controlled_cutoffs(tried, alpha, delta), "quality-cutoffs")
    return counts.join(cuts, "stratum", "left").withColumn("kept", ~base_failed() & ~rejected())


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang", alpha: float = 0.01,
                  delta: float = 0.05) -> DataFrame:
    """One row for each row of ``docs``: doc_id, the counts, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good); other columns and
    labels of unknown documents play no part, and a repeated label counts
    once, as bad if any of its rows is.  Documents without a stratum form one
    of their own.  Without labels only the base rules decide.
    """
    return _judged(docs, labels, ["doc_id"], stratum, alpha, delta).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), "kept")


def good_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang", alpha: float = 0.01,
                   delta: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    return _judged(docs, labels, docs.columns, stratum, alpha, delta).where("kept").select("row.*")
