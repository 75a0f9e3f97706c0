"""Anomaly rules over per-product rating statistics, the alert gate and alert rows.

The rules read the rounded statistics, compare them as doubles, and run as
filters on the (small) per-product table.  The gate is a one-row global
aggregate; the alert rows use it through a scalar subquery, so no side is
joined to the gate and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewflow.operators.ranking import numbered

# Alert wording: the subject and one heading per rule, as the alert carries them.
SUBJECT = "Data Quality Alert - Anomaly Detected"
MEAN_HEADING = "Average ratings anomali detetcted in following items :"
STDDEV_HEADING = "Product stdev ratings anomali detetcted in following items :"
MEAN_LABEL = "average"
STDDEV_LABEL = "standard dev"

MEAN_TARGET, MEAN_TOL = 1.0, 0.1
STDDEV_TARGET, STDDEV_TOL = 4.0, 0.1


def mean_rule(mean: Column, target: float = MEAN_TARGET, tol: float = MEAN_TOL) -> Column:
    """True when the mean is within ``tol`` (relative) of ``target``; NULL mean is not flagged."""
    hit = F.abs(mean.cast("double") - F.lit(float(target))) < F.lit(float(target) * float(tol))
    return F.coalesce(hit, F.lit(False))


def stddev_rule(sd: Column, target: float = STDDEV_TARGET, tol: float = STDDEV_TOL) -> Column:
    """True when the deviation is NULL or more than ``tol`` (relative) away from ``target``."""
    far = F.abs(sd.cast("double") - F.lit(float(target))) > F.lit(float(target) * float(tol))
    return F.coalesce(far, F.lit(True))


def mean_anomalies(stats: DataFrame, **kw) -> DataFrame:
    """Products whose rounded mean is about the target (one star by default)."""
    return stats.filter(mean_rule(F.col("Average_ratings"), **kw)).select("asin", "Average_ratings")


def stddev_anomalies(stats: DataFrame, **kw) -> DataFrame:
    """Products whose rounded deviation is NULL or far from the target (four by default)."""
    return stats.filter(stddev_rule(F.col("standard_dev"), **kw)).select("asin", "standard_dev")


def findings(stats: DataFrame) -> DataFrame:
    """Both rules' findings as ``(rule, asin, metric)`` rows, regardless of the gate; one pass over ``stats``."""
    def finding(rule: str, hit: Column, metric: str) -> Column:
        return F.when(hit, F.struct(F.lit(rule).alias("rule"), "asin", F.col(metric).alias("metric")))

    both = F.array(finding("mean", mean_rule(F.col("Average_ratings")), "Average_ratings"),
                   finding("stddev", stddev_rule(F.col("standard_dev")), "standard_dev"))
    return stats.select(F.explode(F.array_compact(both)).alias("f")).select("f.rule", "f.asin", "f.metric")


def alert_gate(stats: DataFrame, require: str = "all") -> DataFrame:
    """One row: number of findings per rule and whether the alert fires.

    ``require='all'`` fires only when both rules found something; ``'any'``
    fires when either did.
    """
    g = stats.agg(F.count_if(mean_rule(F.col("Average_ratings"))).alias("n_mean"),
                  F.count_if(stddev_rule(F.col("standard_dev"))).alias("n_stddev"))
    a, b = F.col("n_mean") > 0, F.col("n_stddev") > 0
    fire = (a & b) if require == "all" else (a | b)
    return g.select(F.col("n_mean").cast("long"), F.col("n_stddev").cast("long"), fire.alias("fire"))


def _show(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("None"))


def _show_metric(c: Column) -> Column:
    """A statistic with two decimals at most, never in scientific notation: ``4.5``, ``25000000.0``."""
    return F.coalesce(F.regexp_replace(c.cast("decimal(38,2)").cast("string"), r"(\.\d)0$", "$1"), F.lit("None"))


def render(found: DataFrame) -> DataFrame:
    """Add subject, heading and ``key: value`` text to findings."""
    is_mean = F.col("rule") == "mean"
    label = F.when(is_mean, F.lit(MEAN_LABEL)).otherwise(F.lit(STDDEV_LABEL))
    text = F.concat(F.lit("Prod_id: "), _show(F.col("asin")), F.lit("\n"), label, F.lit(": "),
                    _show_metric(F.col("metric")), F.lit("\n"))
    return found.select("rule", "asin", "metric", F.lit(SUBJECT).alias("subject"),
                        F.when(is_mean, F.lit(MEAN_HEADING)).otherwise(F.lit(STDDEV_HEADING)).alias("heading"),
                        text.alias("text"))


def alert_report(stats: DataFrame, require: str = "all") -> DataFrame:
    """Alert rows: every finding when the gate fires, none otherwise."""
    fire = alert_gate(stats, require).select("fire").scalar()
    return render(findings(stats)).filter(fire)


def alert_message(stats: DataFrame, require: str = "all") -> DataFrame:
    """The parts ``(part, subject, text)`` of one message when the gate fires, else no rows.

    Joined in order of ``part``, the texts are the message's body: a heading
    and every product with an unusual deviation, by ``asin``, a missing one
    last.  Findings can number in the millions, so the body stays a table.
    """
    report = alert_report(stats, require)
    found = numbered(report.where("rule = 'stddev'").select("asin", "subject", "text"), F.asc_nulls_last("asin"), name="part")
    heading = alert_gate(stats, require).where("fire").select(
        F.lit(0).cast("long").alias("part"), F.lit(SUBJECT).alias("subject"), F.lit(f"{STDDEV_HEADING} \n\n").alias("text"))
    return heading.unionByName(found.select("part", "subject", "text"))
