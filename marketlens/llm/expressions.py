"""Column expressions that several text operators share. All run inside Spark's engine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a character class and as characters.
SPACE = "[\\x20\\x09-\\x0D]"
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, even where ``body`` uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def text_key(text: Column) -> list[Column]:
    """Two 64-bit hashes ``t1`` and ``t2`` that together stand for a text."""
    return [F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2")]


def words(text: Column) -> Column:
    """Array of the runs between ASCII white space."""
    return F.filter(F.split(text, f"{SPACE}+"), lambda w: w != "")
