"""Secrets in texts: known shapes, and long tokens that look random.

Known shapes are found by pattern.  Other tokens of 20 or more characters are
tested for randomness in the encoding they seem to have: a chi-squared test of
how evenly they use its alphabet, a runs test and a test of serial correlation.
The ordinary words of every text, run together, show how text of each length
scores in these tests.
The longer it is, the further it is from random, so longer tokens give more
evidence.  A Benjamini-Hochberg cut over the whole corpus holds the share of
false findings at ``rate``.
All of it is done by Spark's own expressions.  Ordinary words are most of the
corpus, so their letters are counted by functions that take a whole string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored

_ASSIGN = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
#: Pattern of each kind, in the order in which kinds with the same start are listed.
KINDS = {"assign": _ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
_LEAST_VALUE = 12
_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_DIGITS = "0123456789"
_BASE64 = _LETTERS.upper() + _LETTERS + _DIGITS + "+/"
#: Lower ends of the length ranges, and the steps in which the logarithm of the distance from random is counted.
_LENGTHS, _STEPS_EACH = (20, 24, 32, 48, 96), 20
#: Mean and deviation of that logarithm for ordinary text of these lengths; they count as much as ``_USUAL_TEXTS`` texts.
_USUAL, _USUAL_TEXTS = ((4.1, 0.83), (4.5, 0.75), (5.15, 0.65), (6.05, 0.55), (7.5, 0.43)), 30
#: Matches up to the end of the next token, and holds that token if it is an ordinary word: small letters, perhaps after a capital.
_TO_WORD = r"[^\w+/=-]*+(?:([A-Z]?[a-z]++)(?![\w+/=-])|[\w+/=-]++|\z)"
#: Letters that are taken in one go; every length in ``_LENGTHS`` divides it.
_RUN = 480
#: Small letters in the upper and lower half of the base64 alphabet, common ones first.
_UPPER, _LOWER = "tonisrhlumwypvgkqjxz", "eadcfb"
#: A change between these halves, counted in the same number as products of neighbours, whose sum stays below half of it.
_TURN = 1 << 20


def _places(found: str, gaps: str) -> Column:
    """``(start, end, text)`` of the matches ``found``, from the texts between them; ends are exclusive."""
    return F.expr(f"""CASE WHEN size({found}) > 0 THEN aggregate({found},
        named_struct('at', CAST(0 AS BIGINT), 'i', 0,
                     'out', CAST(array() AS array<struct<start: bigint, end: bigint, text: string>>)),
        (s, m) -> named_struct('at', s.at + length({gaps}[s.i]) + length(m), 'i', s.i + 1,
            'out', array_append(s.out, named_struct('start', s.at + length({gaps}[s.i]),
                                                    'end', s.at + length({gaps}[s.i]) + length(m), 'text', m))),
        s -> s.out) ELSE array() END""")


def _found(rows: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds the matches of ``pattern`` in ``_t`` as array ``name``; texts without any are searched once."""
    rows = rows.withColumn("_f", F.regexp_extract_all("_t", F.lit(pattern), 0))
    rows = rows.withColumn("_g", F.when(F.size("_f") > 0, F.split("_t", pattern, -1)))
    return rows.withColumn(name, _places("_f", "_g")).drop("_f", "_g")


def _alphabet(token: str) -> str:
    return (f"CASE WHEN {token} rlike '^[0-9]+$' THEN '{_DIGITS}'"
            f" WHEN {token} rlike '^[0-9a-f]+$' THEN '{_DIGITS}abcdef' WHEN {token} rlike '^[0-9A-F]+$' THEN '{_DIGITS}ABCDEF'"
            f" WHEN {token} rlike '^[A-Z2-7]+=*$' THEN '{_LETTERS.upper()}234567' ELSE '{_BASE64}' END")


def _step() -> str:
    """Distance from random, in steps, of the text whose counts ``x`` holds."""
    expected = "(2 * x.low * (x.n - x.low) / x.n)"
    even = "(x.size * x.squares / x.n - x.n - x.size + 1) / sqrt(2 * (x.size - 1))"
    runs = f"(x.turns - {expected}) / greatest(sqrt({expected} * greatest({expected} - 1, 0D) / x.n), 0.5D)"
    serial = "12 * x.products / power(x.size, 2) / sqrt(x.n - 1)"
    total = f"power(greatest({even}, 0D), 2) + power({runs}, 2) + power({serial}, 2)"
    return f"CAST(ln(1 + {total}) * {_STEPS_EACH} AS INT)"


def _scored(rows: DataFrame) -> DataFrame:
    """Turns each token's text into its length range, whether it is a plain word, and its distance from random."""
    band = " + ".join(f"CAST(length(x.text) >= {n} AS INT)" for n in _LENGTHS[1:])
    head = f"'band', {band}, 'word', x.text rlike '^[A-Za-z][a-z]*$'"
    rows = rows.withColumn("tokens", F.expr(
        f"transform(tokens, x -> named_struct('start', x.start, 'end', x.end, {head}, 'letters', {_alphabet('x.text')},"
        " 'text', translate(rtrim('=', x.text), '-_', '+/')))"))
    keep = "'start', x.start, 'end', x.end, 'band', x.band, 'word', x.word"
    rows = rows.withColumn("tokens", F.expr(
        f"transform(tokens, x -> named_struct({keep}, 'size', CAST(length(x.letters) AS DOUBLE), 'code',"
        " transform(filter(split(x.text, ''), c -> c <> ''), c -> instr(x.letters, c) - 0.5D - length(x.letters) / 2D)))"))
    # Codes are centred on 0: runs are changes of sign, and neighbours' products sum up their correlation.
    pairs = "zip_with(slice(x.code, 1, size(x.code) - 1), slice(x.code, 2, size(x.code) - 1), (a, b) -> "
    rows = rows.withColumn("tokens", F.expr(
        f"transform(filter(tokens, x -> size(x.code) > 1), x -> named_struct({keep}, 'size', x.size, 'n', CAST(size(x.code) AS DOUBLE),"
        " 'low', CAST(size(filter(x.code, c -> c < 0)) AS DOUBLE),"
        " 'squares', aggregate(array_distinct(x.code), 0D, (s, c) -> s + power(size(filter(x.code, d -> d = c)), 2)),"
        f" 'turns', aggregate({pairs} if((a < 0) <> (b < 0), 1D, 0D)), 0D, (s, c) -> s + c),"
        f" 'products', aggregate({pairs} a * b), 0D, (s, c) -> s + c)))"))
    return rows.withColumn("tokens", F.expr(
        f"transform(tokens, x -> named_struct({keep}, 'step', {_step()}))"))


def _ordinary_pieces(docs: DataFrame) -> DataFrame:
    """``(band, n, piece, sum)``: pieces of ``n`` letters of ordinary words, with their neighbours' products and changes of half."""
    letters = docs.select(F.regexp_replace("text", _TO_WORD, "$1").alias("letters"))
    runs = letters.select(F.explode(F.regexp_extract_all("letters", F.lit(f".{{{_LENGTHS[0]},{_RUN}}}"), F.lit(0))).alias("run"))
    # Twice the centred places in the base64 alphabet, so that they are whole.
    runs = runs.withColumn("code", F.expr("transform(split(run, ''), c -> 2 * ascii(c) - if(c < 'a', 193, 205))"))
    runs = runs.withColumn("pairs", F.expr(
        f"zip_with(code, slice(code, 2, {_RUN}), (a, b) -> coalesce(a * b + if((a < 0) <> (b < 0), {_TURN}, 0), 0))"))
    runs = runs.withColumn("fours", F.expr(
        "transform(sequence(0, size(pairs) - 4, 4), i -> pairs[i] + pairs[i + 1] + pairs[i + 2] + pairs[i + 3])"))
    # Pieces of the letters a to f alone are taken for hexadecimal digits, which are all in the upper half.
    digit = lambda i: f"(2 * ascii(substr(p, {i}, 1)) - 189)"
    each = [f"""transform(regexp_extract_all(run, '.{{{n}}}', 0), (p, i) -> named_struct('band', {band}, 'n', {n}, 'piece', p, 'sum',
        if(p rlike '[^a-f]', aggregate(slice(fours, i * {n // 4} + 1, {n // 4}), 0, (s, x) -> s + x) - pairs[i * {n} + {n - 1}],
           aggregate(sequence(1, {n - 1}), 0, (s, j) -> s + {digit('j')} * {digit('j + 1')}))))""" for band, n in enumerate(_LENGTHS)]
    return runs.select(F.expr(f"inline(concat({', '.join(each)}))"))


def ordinary_text(docs: DataFrame) -> DataFrame:
    """``(band, step, texts)``: how far from random ordinary text of each length is.

    All ordinary words of a text are run together and cut into pieces of the
    least length of each range.
    """
    rows = _ordinary_pieces(docs).withColumnRenamed("piece", "left0")
    # Each letter is taken out in turn; what a piece loses is how often it holds that letter.
    small = _UPPER + _LOWER
    for i, letter in enumerate(small):
        rows = rows.withColumn(f"left{i + 1}", F.expr(f"replace(left{i}, '{letter}', '')"))
    size = lambda i: f"octet_length(left{i})"
    squares = " + ".join(f"({size(i)} - {size(i + 1)}) * ({size(i)} - {size(i + 1)})" for i in range(len(small)))
    rows = rows.selectExpr("band", "n", "sum", f"{size(len(_UPPER))} AS low", f"left{len(small)} AS capitals", f"{squares} AS squares",
                           f"shiftright(sum + {_TURN // 2}, 20) AS turns")
    capitals = ("if(length(capitals) < 2, length(capitals), aggregate(split(capitals, ''), 0,"
                " (s, c) -> s + length(capitals) - length(replace(capitals, c, ''))))")
    rows = rows.withColumn("squares", F.expr(f"squares + {capitals}")).withColumn("digits", F.expr("low = n AND capitals = ''"))
    counts = {"size": "if(digits, 16, 64)", "n": "n", "low": "if(digits, 0, low)", "squares": "squares",
              "turns": "if(digits, 0, turns)", "products": f"if(digits, sum, sum - turns * {_TURN}) / 4"}
    held = ", ".join(f"'{name}', CAST({value} AS DOUBLE)" for name, value in counts.items())
    rows = rows.select("band", F.expr(f"named_struct({held})").alias("x"))
    return rows.select("band", F.expr(_step()).alias("step")).groupBy("band", "step").agg(F.count("*").alias("texts"))


def scan_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``row`` (the columns ``keep``), ``shapes`` (known shapes) and ``tokens`` (other long tokens, with their randomness)."""
    texts = docs.withColumn("_t", F.coalesce("text", F.lit("")))
    rows = texts.select(F.struct(*keep).alias("row"), "_t")
    for kind, pattern in KINDS.items():
        rows = _found(rows, f"_{kind}", pattern)
    rows = _found(rows, "tokens", _TOKEN)
    value = F.filter("_assign", lambda m: F.length(F.regexp_extract(m["text"], _ASSIGN, 2)) >= _LEAST_VALUE)
    rows = rows.withColumn("_assign", value)
    shapes = [F.expr(f"transform(_{kind}, m -> named_struct('start', m.start, 'place', {i}, 'end', m.end, 'kind', '{kind}'))")
              for i, kind in enumerate(KINDS)]
    rows = rows.withColumn("shapes", F.array_sort(F.concat(*shapes)))
    rows = rows.withColumn("tokens", F.expr(
        "filter(tokens, x -> not exists(shapes, s -> s.start < x.end and x.start < s.end))"))
    return _scored(rows.drop("_t", *[f"_{kind}" for kind in KINDS]))


def random_limits(scanned: DataFrame, ordinary: DataFrame, rate: float = 0.01) -> DataFrame:
    """One row with ``limits``: for each length range, the highest step that still counts as random.

    ``scanned`` is from ``scan_texts`` and ``ordinary`` from ``ordinary_text``.
    The logarithm of ordinary text's distance from random is nearly normal,
    with a thinner lower tail.  So a token ``z`` deviations below its mean has a
    p-value of at most exp(-z^2 / 2) / 2, however few texts there are.
    """
    found = scanned.select(F.explode("tokens").alias("x")).where("NOT x.word").select("x.band", "x.step", F.lit(0).cast("long").alias("texts"), F.lit(1).alias("found"))
    steps = (found.union(ordinary.select("band", "step", "texts", F.lit(0))).groupBy("band", "step")
             .agg(F.sum("texts").alias("texts"), F.sum("found").alias("found")))
    # At most one row for each length range and step, whatever the size of the corpus.
    usual = F.expr(f"element_at(array({', '.join(f'struct({m}D AS mean, {d}D AS deviation)' for m, d in _USUAL)}), band + 1)")
    total = lambda value: f"sum(texts * {value}) OVER (PARTITION BY band)"
    score = f"((step + 0.5D) / {_STEPS_EACH})"
    known = steps.withColumn("usual", usual).select(
        "band", "step", "found", F.expr(f"{total(1)} + {_USUAL_TEXTS}").alias("n"),
        F.expr(f"{total(score)} + {_USUAL_TEXTS} * usual.mean").alias("sum"),
        F.expr(f"{total(f'{score} * {score}')} + {_USUAL_TEXTS} * (power(usual.mean, 2) + power(usual.deviation, 2))").alias("squares"))
    below = f"greatest(sum / n - {score}, 0D) / sqrt(squares / n - power(sum / n, 2))"
    tried = known.select("band", "step", "found", F.expr(f"if({score} < sum / n, exp(-power({below}, 2) / 2) / 2, 1D)").alias("p"))
    tried = tried.select("band", "step", "p", F.expr("sum(found) OVER (ORDER BY p)").alias("so_far"),
                         F.expr("sum(found) OVER ()").alias("all"))
    last = tried.select("*", F.expr(f"max(CASE WHEN all > 0 AND p * all <= {rate} * so_far THEN p END) OVER ()").alias("cut"))
    limits = last.where("p <= cut").groupBy("band").agg(F.max("step").alias("step"))
    return limits.agg(F.map_from_entries(F.collect_list(F.struct("band", "step"))).alias("limits"))


def find_secrets(docs: DataFrame, keep: list[str] | None = None, rate: float = 0.01) -> DataFrame:
    """One row for each row of ``docs``: ``row``, ``shapes`` and ``spans``.

    ``row`` holds the row's columns, or those named in ``keep``.  The others
    are arrays of (start, place, end, kind), sorted by start, then kind.
    Offsets count code points from 0, ends are exclusive.  ``spans`` holds the
    known shapes and the random tokens (kind ``random``) that overlap none of
    them.  A null text has no spans.  Rows are judged one by one, so repeated
    rows and ids are no concern.
    """
    scanned = stored(scan_texts(docs, keep or docs.columns), "secrets")
    rows = scanned.crossJoin(F.broadcast(random_limits(scanned, ordinary_text(docs), rate)))
    chance = F.expr("transform(filter(tokens, x -> not x.word and coalesce(x.step <= try_element_at(limits, x.band), false)),"
                    f" x -> named_struct('start', x.start, 'place', {len(KINDS)}, 'end', x.end, 'kind', 'random'))")
    return rows.withColumn("spans", F.array_sort(F.concat("shapes", chance))).drop("tokens", "limits")


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; ``n_chars`` follows if present."""
    text = F.expr(f"""CASE WHEN size(spans) = 0 THEN row.text ELSE concat_ws('', aggregate(spans,
        named_struct('at', CAST(0 AS BIGINT), 'parts', CAST(array() AS array<string>)),
        (s, x) -> named_struct('at', greatest(s.at, x.end), 'parts', CASE WHEN x.start < s.at THEN s.parts ELSE
            concat(s.parts, array(substring(row.text, CAST(s.at + 1 AS INT), CAST(x.start - s.at AS INT)), '{mark}')) END),
        s -> concat(s.parts, array(substring(row.text, CAST(s.at + 1 AS INT)))))) END""")
    rows = find_secrets(docs).select("row", text.alias("text"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
