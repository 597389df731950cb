"""Exact money arithmetic: amounts are decimal(18,2), allocation works in cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
CENTS = "decimal(20,0)"


def money(col: Column) -> Column:
    """Parse a JSON number or numeric text as decimal(18,2); bad text gives null."""
    return col.try_cast(MONEY)


def to_cents(col: Column) -> Column:
    return (col.cast(MONEY) * 100).cast(CENTS)


def from_cents(col: Column) -> Column:
    return (col.cast("decimal(38,0)") / 100).cast(MONEY)


def share_cents(total_c: Column, part_c: Column, whole_c: Column) -> Column:
    """round(total * part / whole) to a whole cent, half away from zero.

    Null when ``whole`` is zero. The product is formed in decimal(38,0), which
    holds cents times cents without overflow. The remainder of the whole-number
    division decides on rounding up, so no quotient is rounded twice.
    """
    whole = F.nullif(whole_c.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    num = (total_c.cast("decimal(38,0)") * part_c.cast("decimal(38,0)")).cast("decimal(38,0)")
    rest = num % whole
    up = F.when(2 * F.abs(rest) >= F.abs(whole), F.signum(num) * F.signum(whole)).otherwise(0)
    return ((num - rest) / whole).cast(CENTS) + up.cast(CENTS)
