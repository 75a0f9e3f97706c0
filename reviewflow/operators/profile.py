"""Column quality profile of a table: missing values, empty strings, distinct values.

All counts for all columns come from one scan.  Distinct values per column
are exact; each column is projected to its own ``(column, value)`` pairs and
deduplicated by one shuffle on the pair, so no column's values are ever held
in a single task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_quality_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, empties (strings only) and distinct values."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)],
        *[(F.count_if(F.col(f.name) == "") if isinstance(f.dataType, T.StringType)
           else F.lit(None).cast("long")).alias(f"e{i}") for i, f in enumerate(fields)],
    )
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i).alias("pos"),
                               F.col(f"n{i}").alias("nulls"), F.col(f"e{i}").alias("empties"))
                      for i, f in enumerate(fields)])
    base = counts.select(F.col("_rows").alias("rows"), F.inline(pairs))

    # Distinct values: one hashed value per (column, row); values are compared
    # exactly by serialising each to JSON-like text inside a typed struct key.
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    values = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.to_json(F.struct(F.col(f.name).alias("v")), exact).alias("v"))
        for i, f in enumerate(fields)])).alias("p")).select("p.pos", "p.v")
    # Only digests are shuffled, not the values themselves.
    non_null = values.filter(F.col("v") != "{}").select("pos", F.unhex(F.sha2("v", 256)).alias("v"))
    distinct = non_null.distinct().groupBy("pos").agg(F.count(F.lit(1)).alias("distinct_values"))
    out = base.join(distinct, "pos", "left")
    return out.select("column", F.col("rows").cast("long"), F.col("nulls").cast("long"),
                      F.col("empties").cast("long"),
                      F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"))
