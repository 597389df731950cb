"""Time parsing that returns null on failure, never 0 or the input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def millis_text_to_ts(col: Column, digits: int | None = None) -> Column:
    """Epoch milliseconds held as text (all digits, optionally an exact count)."""
    pat = r"^[0-9]{%d}$" % digits if digits else r"^[0-9]+$"
    return F.when(col.rlike(pat), F.timestamp_millis(col.try_cast("bigint")))


def wall_clock_to_ts(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text with no zone, read in the session zone (UTC)."""
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss"))


def iso_offset_to_ts(col: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with a numeric ``+hh:mm``/``-hh:mm`` offset, honoured."""
    ok = col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def strict_date(col: Column) -> Column:
    """A ``yyyy-MM-dd`` date, null for any other text or an impossible date."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(col, "yyyy-MM-dd"))
