"""Column expressions for star ratings and their statistics.

Everything here is a plain ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and behaves the same whether or not
the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A delivered rating is accepted when, after trimming ASCII white space, it is
# a decimal numeral: optional sign, digits, optional fraction.  Group 1 keeps
# the signed integer part, which is the rating truncated toward zero.
_NUMERAL = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def cast_rating(raw: Column | str) -> Column:
    """Turn delivered rating text into an INT, truncating toward zero.

    ``'5.9'`` gives 5, ``'-0.9'`` gives 0, ``' 4 '`` gives 4; ``''``, ``'abc'``,
    ``'five'``, NULL and values too large for an INT give NULL.  No range check
    is made here; that belongs to validation.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = raw.cast("string")
    whole = F.regexp_extract(text, _NUMERAL, 1)
    return F.when(text.rlike(_NUMERAL), whole.try_cast("int")).cast("int")


def half_up_ratio(total: Column, count: Column, digits: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``digits`` decimals.

    Computed in exact integer arithmetic on the sum and count, so the result
    equals the exact mean rounded, however many rows a group holds.  NULL when
    ``count`` is zero or NULL.
    """
    scale = 10 ** digits
    num = F.abs(total).cast("long") * (2 * scale) + count.cast("long")
    den = count.cast("long") * 2
    whole = (num - num % den) / den
    return F.when(count > 0, F.signum(total) * whole / F.lit(float(scale))).cast("double")


def mean_half_up(rating: Column | str, digits: int = 2) -> Column:
    """Aggregate: exact mean of non-NULL ratings, rounded half up."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return half_up_ratio(F.sum(rating.cast("long")), F.count(rating), digits)


def stddev_half_up(rating: Column | str, digits: int = 2) -> Column:
    """Aggregate: sample standard deviation rounded half up; NULL under two ratings.

    Built from count, sum and sum of squares (see ``stddev_from_moments``), so
    batch, incremental and streaming statistics agree to the last digit.
    """
    rating = F.col(rating) if isinstance(rating, str) else rating
    r = rating.cast("long")
    return stddev_from_moments(F.count(r), F.sum(r), sum_of_squares(r), digits)


def sum_of_squares(rating: Column) -> Column:
    """Aggregate: exact sum of squared whole ratings, wide enough for any ratings that an INT holds."""
    return F.sum((rating * rating).cast("decimal(28,0)"))


def stddev_from_moments(n: Column, s1: Column, s2: Column, digits: int = 2) -> Column:
    """Sample standard deviation from count, sum and sum of squares, rounded.

    Used where statistics are kept as mergeable running totals (incremental
    and streaming jobs).  The variance numerator ``n * s2 - s1 * s1`` is exact
    in integer arithmetic for integer ratings, so the only rounding is the
    final square root.
    """
    num = (n.cast("decimal(38,0)") * s2.cast("decimal(38,0)")
           - s1.cast("decimal(38,0)") * s1.cast("decimal(38,0)"))
    den = n.cast("decimal(38,0)") * (n - 1).cast("decimal(38,0)")
    var = num.cast("double") / den.cast("double")
    return F.when(n >= 2, F.round(F.sqrt(F.greatest(var, F.lit(0.0))), digits))


def parse_votes(vote: Column | str) -> Column:
    """Helpful votes as a whole number: thousands separators removed, NULL is 0."""
    vote = F.col(vote) if isinstance(vote, str) else vote
    return F.coalesce(F.regexp_replace(vote, ",", "").try_cast("long"), F.lit(0).cast("long"))
