"""Text column helpers: Java-style trimming and splitting, tokens, wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a JVM String.trim() removes: every code point up to the space.
_EDGE_WS = r"^[\x00-\x20]+|[\x00-\x20]+$"

# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def jtrim(col: Column) -> Column:
    """Trim leading and trailing white space and control characters."""
    return F.regexp_replace(col, _EDGE_WS, "")


def split_drop_trailing(col: Column, pattern: str) -> Column:
    """Split on a regular expression, dropping trailing empty pieces only.

    Inner empty pieces stay, as with a JVM String.split. An input that is all
    separators, or empty, gives an empty array.
    """
    parts = F.split(col, pattern, -1)
    trailing = F.aggregate(
        F.reverse(parts),
        F.struct(F.lit(True).alias("run"), F.lit(0).alias("n")),
        lambda acc, x: F.when(acc["run"] & (x == ""), F.struct(F.lit(True).alias("run"), (acc["n"] + 1).alias("n")))
        .otherwise(F.struct(F.lit(False).alias("run"), acc["n"].alias("n"))),
    )["n"]
    return F.slice(parts, 1, F.size(parts) - trailing)


def words(col: Column) -> Column:
    """Pieces between runs of white space, empty pieces removed."""
    return F.filter(F.split(col, r"\s+"), lambda w: w != "")


def tokens(col: Column) -> Column:
    """Lower-cased runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def pieces(col: Column, sep: str = r"\|") -> Column:
    """Split a packed list on a separator, keeping every piece as written."""
    return F.split(col, sep, -1)


def phrase_in(text_tokens: Column, phrase_tokens: Column) -> Column:
    """True when the phrase's tokens occur consecutively, in order, among the text's.

    Tokens hold only letters and digits, so a space is a safe joint.
    """
    hay = F.concat(F.lit(" "), F.array_join(text_tokens, " "), F.lit(" "))
    needle = F.concat(F.lit(" "), F.array_join(phrase_tokens, " "), F.lit(" "))
    return (F.size(phrase_tokens) > 0) & F.coalesce(F.instr(hay, needle) > 0, F.lit(False))


def wildcard_to_like(pattern: str) -> str:
    """Translate ``*`` (any run) and ``?`` (one character) to a LIKE pattern.

    Every other character matches itself; ``%``, ``_`` and the escape are escaped.
    """
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in "%_\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def is_whole_number(col: Column) -> Column:
    return col.rlike(r"^[+-]?[0-9]+$")


def parse_int(col: Column) -> Column:
    """A whole number after trimming spaces, else null."""
    t = F.trim(col)
    return F.when(is_whole_number(t), F.regexp_replace(t, r"^\+", "").try_cast("int"))
