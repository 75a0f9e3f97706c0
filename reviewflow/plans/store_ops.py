"""Operations on the stored review table: updates, retrieval, de-duplication, merge.

Every rewrite produces a new snapshot of a :class:`VersionedTable`; the
previous snapshot stays readable, and no job overwrites the files it reads.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewflow.operators.duplicates import REVIEW_KEY, TIE_BREAK
from reviewflow.plans.storage import VersionedTable, stored

#: Requests that one task takes its cases through, all cases together.
STEPS_EACH = 250_000
_INT = re.compile(r"[+-]?[0-9]+", re.ASCII)
_INT_RANGE = {T.IntegerType: 2 ** 31, T.LongType: 2 ** 63, T.ShortType: 2 ** 15, T.ByteType: 2 ** 7}


def convert_value(value: str | None, dtype: T.DataType):
    """``(ok, converted)`` for request text ``value`` against a column type.

    Integers need an integer numeral that fits the type, booleans need
    ``'true'`` or ``'false'``, strings take any text; NULL fits every type.
    Other types (structs, arrays, timestamps) take only NULL.
    """
    if value is None:
        return True, None
    if isinstance(dtype, T.StringType):
        return True, value
    if isinstance(dtype, T.BooleanType):
        return (value in ("true", "false")), value == "true"
    for kind, bound in _INT_RANGE.items():
        if isinstance(dtype, kind):
            if _INT.fullmatch(value) and -bound <= int(value) < bound:
                return True, int(value)
            return False, None
    return False, None


def _type_at(schema: T.StructType, path: list[str]) -> T.DataType:
    """Type of a column or of a field inside it; ``ValueError`` if there is none."""
    found = schema
    for name in path:
        if not isinstance(found, T.StructType) or name not in found.names:
            raise ValueError(f"unknown column {'.'.join(path)!r}")
        found = found[name].dataType
    return found


def _replaced(column: Column, dtype: T.DataType, path: list[str], value: Column) -> Column:
    """``column`` with the field at ``path`` set; a missing struct is made, its other fields NULL."""
    if not path:
        return value
    return F.struct(*[(_replaced(column[f.name], f.dataType, path[1:], value) if f.name == path[0] else column[f.name]).alias(f.name)
                      for f in dtype.fields])


def update_where(df: DataFrame, filter_column: str, filter_value, update_column: str, update_value,
                 new_columns: dict[str, T.DataType] | None = None) -> DataFrame:
    """Set ``update_column`` to ``update_value`` on rows where ``filter_column`` equals ``filter_value``.

    ``'style.size'`` names a field inside a struct; it is NULL when the struct
    is, and setting it makes the struct.  A list matches when any element
    equals the value.  ``filter_value=None`` matches NULL.  Values are given as
    text and converted to the target's type; a request that names a missing
    column or a value that does not convert is refused (``ValueError``).
    Columns in ``new_columns`` may be created: NULL on rows the update does not
    touch.
    """
    for name, dtype in (new_columns or {}).items():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    split = lambda name: [name] if name in df.columns else name.split(".")
    source, target = split(filter_column), split(update_column)
    kind, wanted = _type_at(df.schema, source), _type_at(df.schema, target)
    ok, value = convert_value(update_value, wanted)
    if not ok:
        raise ValueError(f"value {update_value!r} does not fit column {update_column!r} of type {wanted}")
    found = F.col(f"`{source[0]}`")
    for name in source[1:]:
        found = found[name]
    if filter_value is None:
        match = found.isNull()
    elif isinstance(kind, T.ArrayType):
        match = F.array_contains(found.cast("array<string>"), str(filter_value))
    else:
        match = found.cast("string") == F.lit(str(filter_value))
    old = F.col(f"`{target[0]}`")
    new = _replaced(old, df.schema[target[0]].dataType, target[1:], F.lit(value).cast(wanted))
    return df.withColumn(target[0], F.when(F.coalesce(match, F.lit(False)), new).otherwise(old))


def _checked(requests: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Requests with ``reason``, why one doesn't fit the columns, else NULL, and their values as the column shows them."""
    value, target = F.col("update_value"), F.col("update_column")
    fits, shown = value.isNull(), value
    for name, dtype in types.items():
        own = target == name
        if isinstance(dtype, T.StringType):
            fits = F.when(own, True).otherwise(fits)
        elif isinstance(dtype, T.BooleanType):
            fits = F.when(own, value.isNull() | value.isin("true", "false")).otherwise(fits)
        elif type(dtype) in _INT_RANGE:
            number = F.when(value.rlike(f"^{_INT.pattern}$"), value.try_cast(dtype)).cast("string")
            fits, shown = F.when(own, value.isNull() | number.isNotNull()).otherwise(fits), F.when(own, number).otherwise(shown)
    known = list(types)
    reason = (F.when(~F.col("filter_column").isin(known), F.concat(F.lit("unknown filter column "), "filter_column"))
              .when(~target.isin(known), F.concat(F.lit("unknown update column "), target))
              .when(~fits, F.concat(F.lit("value does not fit column "), target)))
    return requests.withColumn("reason", reason).withColumn("update_value", shown)


def apply_requests(store: DataFrame, requests: DataFrame, new_columns: dict[str, T.DataType] | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply queued update requests in order of ``requested_at``, then ``request_id``.

    Returns ``(updated_rows, refused_requests)``.  Requests meet the rows by
    joins on the columns they filter on.  Rows that meet the same requests
    with the same values share one case; what its requests do in order is
    worked out once and joined back.  Where several requests pick the same
    rows for good and set the same column, only the last one is looked at.
    Requests that filter on a column which others change can't be joined
    beforehand: every case goes through all of them, so the cases are dealt
    out to as many tasks as that work needs.
    """
    for name, dtype in (new_columns or {}).items():
        if name not in store.columns:
            store = store.withColumn(name, F.lit(None).cast(dtype))
    types = {f.name: f.dataType for f in store.schema.fields}
    checked = _checked(requests, types)
    refused = checked.where("reason IS NOT NULL").select("request_id", "reason")
    good = checked.where("reason IS NULL")
    # At most one row for each pair of the store's columns.
    pairs = good.select("filter_column", "update_column").distinct().collect()
    changed = sorted({r["update_column"] for r in pairs})
    moving = sorted({r["filter_column"] for r in pairs} & set(changed))
    fixed = sorted({r["filter_column"] for r in pairs} - set(changed))
    if not changed:
        return store, refused
    request = F.struct("requested_at", "request_id", "filter_column", "filter_value", "update_column", "update_value")
    # What no request filters on isn't read in between, so its last value is enough.
    between = F.when(F.col("filter_column").isin(moving) | F.col("update_column").isin(moving), request)
    good = good.groupBy("filter_column", "filter_value", "update_column", between.alias("_between")).agg(F.max(request).alias("_last")).select("_last.*")
    groups = {c: good.where(F.col("filter_column") == c).groupBy(F.struct(F.col("filter_value").alias("v")).alias(f"_key_{c}"))
              .agg(F.collect_list(request).alias(f"_of_{c}")) for c in fixed}
    keyed = store.select("*", *[F.col(c).cast("string").alias(f"_now_{c}") for c in moving],
                         *[F.struct(F.col(c).cast("string").alias("v")).alias(f"_own_{c}") for c in fixed])
    for c in fixed:
        keyed = keyed.join(groups[c].select(f"_key_{c}"), F.col(f"_own_{c}") == F.col(f"_key_{c}"), "left").drop(f"_own_{c}")
    keys = [*[f"_now_{c}" for c in moving], *[f"_key_{c}" for c in fixed]]
    cases = stored(keyed.select(*keys).distinct(), "update-cases")
    unsettled = good.where(F.col("filter_column").isin(moving))
    tasks = cases.count() * (unsettled.count() + 1) // STEPS_EACH + 1
    for c in fixed:
        cases = cases.join(groups[c], f"_key_{c}", "left")
    cases = cases.repartition(tasks, *keys)
    always = unsettled.agg(F.collect_list(request).alias("_of"))
    none = F.array().cast(always.schema["_of"].dataType)
    queue = F.array_sort(F.concat("_of", *[F.coalesce(f"_of_{c}", none) for c in fixed]))
    cell = lambda was, value: F.struct(was.alias("set"), value.cast("string").alias("value"))

    def step(now: Column, r: Column) -> Column:
        met = F.lit(True)
        for c in moving:
            met = F.when(r["filter_column"] == c, now[c]["value"].eqNullSafe(r["filter_value"])).otherwise(met)
        hit = lambda c: met & (r["update_column"] == c)
        return F.struct(*[cell(now[c]["set"] | hit(c), F.when(hit(c), r["update_value"]).otherwise(now[c]["value"])).alias(c) for c in changed])

    start = F.struct(*[cell(F.lit(False), F.col(f"_now_{c}") if c in moving else F.lit(None)).alias(c) for c in changed])
    outcomes = cases.crossJoin(always).select(*[F.col(k).alias(f"{k}_") for k in keys], F.aggregate(queue, start, step).alias("_new"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_"))
    new = {c: F.when(F.col(f"_new.{c}.set"), F.col(f"_new.{c}.value").cast(types[c])).otherwise(F.col(c)) for c in changed}
    return keyed.join(outcomes, same).select(*[new[c].alias(c) if c in new else F.col(c) for c in types]), refused


def apply_update_requests(spark: SparkSession, store: VersionedTable, requests: DataFrame) -> DataFrame:
    """Apply the queue to the newest snapshot and commit the result as a new version."""
    current = store.read()
    updated, _ = apply_requests(current, requests, {"moderation_flag": T.StringType()})
    _, path = store.commit(updated)
    return spark.read.parquet(path)


def retrieve_fields(stored: DataFrame, field: str, mode, keys=("asin", "reviewerID", "unixReviewTime")) -> DataFrame:
    """All stored rows with one field kept, dropped or replaced by a constant.

    ``mode`` 1 or True keeps the key columns plus ``field``; 0 or False keeps
    every column but ``field``; a text value keeps the key columns plus
    ``field`` holding that text on every row.  No row is filtered.
    """
    if isinstance(mode, str):
        return stored.select(*keys, F.lit(mode).alias(field))
    if mode is True or mode == 1:
        return stored.select(*keys, field)
    if mode is False or mode == 0:
        return stored.drop(field)
    raise ValueError(f"mode must be 1, 0, True, False or a text value, not {mode!r}")


def upsert(store: DataFrame, incoming: DataFrame, key=REVIEW_KEY) -> DataFrame:
    """Merge incoming rows into a store with one row per key; newer versions win.

    Versions are ordered by ``ingested_at``; at equal times an incoming row
    beats the stored row and, among incoming rows, the greater
    ``(batch_file, line_no)`` wins.  The winner replaces every column.  One
    ``max`` aggregate per key, computed partially map-side.
    """
    cols = store.columns
    s = store.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_bf"),
                     F.lit(None).cast("long").alias("_ln"))
    i = incoming.select(*[F.col(c) if c in incoming.columns else F.lit(None).alias(c) for c in cols],
                        F.lit(1).alias("_src"), F.col("batch_file").alias("_bf"), F.col("line_no").alias("_ln"))
    both = s.unionByName(i)
    rest = [c for c in cols if c not in key]
    ordering = F.struct(F.col("ingested_at").alias("_t"), "_src", "_bf", "_ln",
                        *[F.col(c) for c in TIE_BREAK if c in rest],
                        *[F.col(c) for c in rest if c not in TIE_BREAK and c != "ingested_at"],
                        F.col("ingested_at"))
    best = both.groupBy(*key).agg(F.max(ordering).alias("_b"))
    return best.select(*[F.col(c) if c in key else F.col(f"_b.{c}").alias(c) for c in cols])


def version_history(reviews: DataFrame, incoming: DataFrame, key=REVIEW_KEY) -> DataFrame:
    """Every version of each review with the period in which it was current.

    Deliveries of a key go by ``ingested_at``; one starts a version when its
    rating, text, reviewer name or summary differs from the delivery before
    it.  Of deliveries at the same time one counts, the one that ``upsert``
    would keep.  The newest version has no ``valid_to``.
    """
    what = F.struct(*TIE_BREAK)
    s = reviews.select(*key, "ingested_at", F.struct(F.lit(0).alias("source"), F.lit("").alias("file"), F.lit(0).cast("long").alias("line"), what.alias("what")).alias("d"))
    i = incoming.select(*key, "ingested_at", F.struct(F.lit(1).alias("source"), F.col("batch_file").alias("file"), F.col("line_no").alias("line"), what.alias("what")).alias("d"))
    deliveries = s.unionByName(i).groupBy(*key, "ingested_at").agg(F.max("d").alias("d")).select(*key, "ingested_at", "d.what")
    by_time = Window.partitionBy(*key).orderBy("ingested_at")
    # A first delivery has nothing before it, not even missing values.
    before = F.lag(F.struct("what")).over(by_time)
    starts = deliveries.withColumn("before", before).where("before IS NULL OR NOT (before.what <=> what)")
    return starts.select(*key, F.row_number().over(by_time).alias("version"), *[f"what.{c}" for c in TIE_BREAK],
                         F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(by_time).alias("valid_to"))
