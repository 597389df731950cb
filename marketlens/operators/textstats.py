"""Word counts, an inverted index and per-user search term weights.

Tokens are exploded and counted with grouped aggregates, which combine
map-side: a user or a word holding a large share of rows is pre-summed in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.text import TOKEN_PATTERN


def word_count(df: DataFrame, col: str, split: Column | None = None) -> DataFrame:
    """Occurrences of each word; words are white-space separated and case-sensitive.

    Empty pieces are dropped after the explode, as a plain predicate that stays
    in generated code.
    """
    w = split if split is not None else F.split(F.col(col), r"\s+")
    return (df.where(F.col(col).isNotNull()).select(F.explode(w).alias("word")).where(F.col("word") != "")
            .groupBy("word").agg(F.count("*").alias("n")))


def term_file_counts(df: DataFrame, text_col: str, file_col: str) -> DataFrame:
    """Occurrences of each word in each file."""
    return (df.where(F.col(text_col).isNotNull())
            .select(F.col(file_col).alias("file"), F.explode(F.split(F.col(text_col), r"\s+")).alias("word"))
            .where(F.col("word") != "")
            .groupBy("word", "file").agg(F.count("*").alias("n")))


def inverted_index(counts: DataFrame) -> DataFrame:
    """For each word its postings ``(file, n)`` sorted by file (an unnamed file last).

    A posting list holds one entry per file, so its length is bounded by the
    number of files, not by the number of occurrences.
    """
    keyed = F.struct(F.col("file").isNull().alias("k"), F.col("file"), F.col("n"))
    return counts.groupBy("word").agg(
        F.transform(F.sort_array(F.collect_list(keyed)),
                    lambda p: F.struct(p["file"].alias("file"), p["n"].alias("n"))).alias("postings"))


def user_term_frequencies(searches: DataFrame, text_col: str = "key_word", tokenizer=None) -> DataFrame:
    """Each user's term counts and each term's share of the user's tokens.

    ``tokenizer`` maps a text column to an array of terms; by default terms are
    runs of Unicode letters and digits, lower-cased after the explode.
    """
    split = tokenizer(F.col(text_col)) if tokenizer is not None else F.regexp_extract_all(
        F.col(text_col), F.lit(TOKEN_PATTERN), 0)
    raw = searches.where(F.col(text_col).isNotNull()).select("uid", F.explode(split).alias("term"))
    toks = raw if tokenizer is not None else raw.select("uid", F.lower("term").alias("term"))
    counts = toks.groupBy("uid", "term").agg(F.count("*").alias("n"))
    totals = counts.groupBy("uid").agg(F.sum("n").alias("_total"))
    return counts.join(totals, "uid").select("uid", "term", "n", (F.col("n") / F.col("_total")).alias("tf"))


def user_keywords(tf: DataFrame, n: int = 3) -> DataFrame:
    """Each user's ``n`` most distinctive terms by tf * ln(U / (df + 1)), joined by commas."""
    users = tf.select("uid").distinct().agg(F.count("*").alias("u")).scalar()
    dfreq = tf.groupBy("term").agg(F.count("*").alias("df"))
    scored = tf.join(dfreq, "term").withColumn("score", F.col("tf") * F.log(users / (F.col("df") + 1)))
    rank = F.row_number().over(Window.partitionBy("uid").orderBy(F.col("score").desc(), F.col("term").asc()))
    top = scored.withColumn("rank", rank).where(F.col("rank") <= n)
    return top.groupBy("uid").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]), ",")
        .alias("keywords"))
