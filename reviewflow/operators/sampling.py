"""Stratified sampling: an exact number of rows per product, chosen uniformly.

Each row draws a uniform key ``u``; a product's sample is its ``k`` rows with
the smallest keys, which is a uniform draw without replacement.  Sorting every
row of a product would put a hot product (a third of the table) in one task,
so the rows are pre-filtered to ``u`` below a per-product threshold chosen so
that about ``k`` plus a few standard deviations survive.  A product that
happens to keep fewer than ``k`` candidates is redone on all its rows, so the
result is exact whatever the draw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, key: str = "asin", fraction: float = 0.01, seed: int = 17, spare: float = 5) -> DataFrame:
    """Exactly ``ceil(fraction * n)`` uniformly chosen rows of every ``key`` group.

    ``spare`` is by how many standard deviations candidates are to outnumber
    the sample; it changes the work, not the result.
    """
    cols = df.columns
    keyed = df.withColumn("_u", F.rand(seed))
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)).cast("long")) \
        .withColumn("_t", F.least(F.lit(1.0), (F.col("_k") + F.sqrt(F.col("_k")) * spare + 2 * spare) / F.col("_n")))
    j = keyed.join(sizes, keyed[key].eqNullSafe(sizes[key]), "inner").drop(sizes[key])
    cand = j.filter(F.col("_u") <= F.col("_t"))
    # Counted from the sizes, so that a product without any candidate is redone too.
    found = cand.groupBy(F.col(key).alias("_found")).agg(F.count(F.lit(1)).alias("_c"))
    short = (sizes.join(found, sizes[key].eqNullSafe(found["_found"]), "left")
             .filter(F.coalesce("_c", F.lit(0)) < F.col("_k")).select(F.col(key).alias("_short")))
    redo = j.join(short, j[key].eqNullSafe(short["_short"]), "left_semi")
    kept = cand.join(short, cand[key].eqNullSafe(short["_short"]), "left_anti")
    pool = kept.unionByName(redo)
    w = Window.partitionBy(key).orderBy("_u")
    return pool.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= F.col("_k")).select(*cols)
