"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_day_of_seconds(secs: Column | str) -> Column:
    """UTC calendar date of seconds since the epoch."""
    return F.date_from_unix_date(F.floor(_col(secs) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month_of_seconds(secs: Column | str) -> Column:
    """'YYYY-MM' of seconds since the epoch, in UTC."""
    return F.date_format(utc_day_of_seconds(secs), "yyyy-MM")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since the epoch of a timestamp (fraction dropped toward -inf)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")
