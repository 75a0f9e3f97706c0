"""Judges URLs by rules, and the rest by what the rules say about similar URLs.

URLs form a tree: domain labels from the right, then path segments, with
variable segments such as numbers generalised to a wildcard.  Pages that a
rule decides are the labelled examples.  Each node counts how many of them are
blocked.  Sibling branches whose share does not differ from their parent's by
more than chance are merged, and keep one common count.  From the root down, a
node's share is smoothed by its parent's; a URL's verdict is that of the
deepest node on its way.  All steps are Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.llm.storage import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Labelled pages that a parent's share counts for, and the z-value from which two shares differ.
WEIGHT, DIFFERENT = 5.0, 2.576


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a column of URLs; both empty without a scheme."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def longest_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host/path) that fits columns ``host`` and ``path``, as a struct, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _way() -> Column:
    """Hashes of the nodes from the top of the tree to a URL's template."""
    labels = "reverse(split(host, '[.]'))"
    segments = "transform(filter(split(path, '/'), s -> s <> ''), s -> CASE WHEN s rlike '[0-9]' THEN '/*' ELSE concat('/', s) END)"
    return F.expr(f"""aggregate(concat({labels}, {segments}), array(0L),
        (way, s) -> array_append(way, xxhash64(element_at(way, -1), s)))""")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row for each row of ``pages(page_id, url)``.

    ``rule`` is the longest rule that fits, else null.  Pages without one are
    blocked if most labelled pages around them are, and allowed if there is
    nothing to go by.  A null URL has an empty host and path.
    """
    host, path = url_parts("url")
    ruled = pages.select("page_id", host.alias("host"), path.alias("path")).fillna("", ["host", "path"])
    ruled = stored(ruled.withColumn("found", longest_rule(rules)).withColumn("way", _way()), "urls")
    ways = (ruled.groupBy(F.element_at("way", -1).alias("template"))
            .agg(F.first("way").alias("way"), F.count("found").alias("n"),
                 F.count_if(F.col("found.verdict") == "block").alias("bad")))
    steps = ways.select("template", "n", "bad", F.posexplode("way").alias("depth", "node"),
                        F.col("way").alias("_w")).withColumn("parent", F.expr("get(_w, depth - 1)")).drop("_w")
    nodes = steps.groupBy("node", "parent").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    above = nodes.select(F.col("node").alias("parent"), (F.col("bad") / F.greatest("n", F.lit(1))).alias("share"))
    nodes = nodes.join(above, "parent", "left")
    spread = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(1e-4)) / F.greatest("n", F.lit(1)))
    alike = F.coalesce(F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - F.col("share")) < DIFFERENT * spread, F.lit(False))
    nodes = nodes.select("node", "parent", "n", "bad", (alike | (F.col("n") == 0)).alias("alike"))
    merged = nodes.where("alike").groupBy("parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    nodes = nodes.join(merged, "parent", "left").select(
        "node", F.when(F.col("alike"), F.coalesce("all_n", "n")).otherwise(F.col("n")).alias("n"),
        F.when(F.col("alike"), F.coalesce("all_bad", "bad")).otherwise(F.col("bad")).alias("bad"))
    counts = F.array_sort(F.collect_list(F.struct("depth", "n", "bad")))
    share = F.expr(f"aggregate(counts, 0D, (p, x) -> (x.bad + {WEIGHT} * p) / (x.n + {WEIGHT}))")
    judged = (steps.select("template", "depth", "node").join(nodes, "node").groupBy("template")
              .agg(counts.alias("counts")).select("template", F.when(share > 0.5, "block").otherwise("allow").alias("own")))
    return (ruled.withColumn("template", F.element_at("way", -1)).join(judged, "template")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "own").alias("verdict")))
