"""Search predicates over documents, run as scans with built-in expressions.

Text matching works on tokens: maximal runs of Unicode letters and digits,
lower-cased. Paged results are a bounded top-k (``orderBy().limit()``), which
Spark runs as a per-task top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import phrase_in, tokens, wildcard_to_like


def _phrase_tokens(phrase: str) -> Column:
    return tokens(F.lit(phrase))


def piece_equals(col: Column, value: str, sep: str = r"\|") -> Column:
    """True when one of the ``sep``-separated pieces equals ``value`` exactly."""
    return F.array_contains(F.split(col, sep, -1), value)


def search_all(df: DataFrame, phrase_col: str, phrase: str, term_col: str, term: str) -> DataFrame:
    """A phrase match AND an exact piece."""
    return df.where(phrase_in(tokens(F.col(phrase_col)), _phrase_tokens(phrase)) & piece_equals(F.col(term_col), term))


def page(df: DataFrame, order: list[Column], start: int, size: int) -> DataFrame:
    """Ranks ``start + 1`` to ``start + size`` under ``order`` (which must end in a unique key)."""
    top = df.orderBy(*order).limit(start + size)
    # at most start + size rows reach this window
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.where(F.col("rank") > start)


def leading_number(col: Column) -> Column:
    return F.regexp_extract(col, r"^\s*([0-9]+)", 1).try_cast("int")


def search_any(df: DataFrame, phrase_col: str, phrase: str, term_col: str, term: str,
               order: list[Column], start: int = 0, size: int = 10) -> DataFrame:
    """A phrase match OR an exact piece, ordered and paged."""
    hits = df.where(phrase_in(tokens(F.col(phrase_col)), _phrase_tokens(phrase)) | piece_equals(F.col(term_col), term))
    return page(hits, order, start, size)


def search_wildcard(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Whole-value wildcard match: ``*`` any run, ``?`` one character, case-sensitive."""
    return df.where(F.col(col).like(wildcard_to_like(pattern)))


def search_in(df: DataFrame, col: str, values: list[str], sep: str = r"\|") -> DataFrame:
    """Some ``sep``-separated piece equals one of ``values`` exactly."""
    wanted = F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")
    return df.where(F.arrays_overlap(F.split(F.col(col), sep, -1), wanted))


def search_range(df: DataFrame, col: Column, lo, hi) -> DataFrame:
    return df.where(col.between(lo, hi))


def any_token_in(col: Column, text: str) -> Column:
    return F.arrays_overlap(tokens(col), _phrase_tokens(text))


def highlight(col: Column, terms: list[str]) -> Column:
    """Wrap each token equal to one of ``terms`` (case ignored) in ``<em>`` tags, keeping its case."""
    import re
    alts = "|".join(re.escape(t) for t in terms if t)
    if not alts:
        return col
    pat = r"(?iu)(?<![\p{L}\p{Nd}])(" + alts + r")(?![\p{L}\p{Nd}])"
    return F.regexp_replace(col, pat, "<em>$1</em>")

