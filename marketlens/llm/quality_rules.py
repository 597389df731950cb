"""Rule-based document quality: counts within a text, and lines that a host repeats across its documents.

Boilerplate such as navigation, notices and licences recurs in many documents of one host. Lines above the limit are
taken out, and a document of which little is left is rejected. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.expressions import SPACE, SPACES, let, text_key, words
from marketlens.llm.storage import stored


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice in the array."""
    def windows(ws: Column) -> Column:
        at = F.when(F.size(ws) > 2, F.sequence(F.lit(0), F.size(ws) - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(at, lambda i: F.struct(
            F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"), i.alias("i"))))

    def twice(ordered: Column) -> Column:
        return F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (w["h"] == F.get(ordered, i + 1)["h"]))

    covered = F.flatten(F.transform(let(let(tokens, windows), twice),
                                    lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def measures(text: Column) -> Column:
    """Struct of counts over one text: words, their characters, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return let(words(text), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"),
        F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
        repeated_window_words(ws).alias("n_repeat_words")))


def line_sizes(text: Column) -> Column:
    """Hash and word count of each line with a word; case and outer white space make no difference to the hash."""
    lines = F.filter(F.transform(F.split(F.lower(text), "\n"), lambda line: F.btrim(line, F.lit(SPACES))),
                     lambda line: line != "")
    return F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("line"),
                                                    F.size(F.split(line, f"{SPACE}+")).alias("words")))


def judge(df: DataFrame, id_col: str, text_col: str, host_col: str, max_documents: int = 20,
          min_left: float = 0.2, min_words: int = 50, salts: int = 16) -> DataFrame:
    """Counts and a verdict for each document.

    Returns ``id_col``, the counts of ``measures``, ``base_failed`` (fewer than ``min_words`` words, or more than half
    of them in repeated windows), ``boilerplate_words`` and ``kept``. A line is boilerplate if more than
    ``max_documents`` different texts of its host have it, so exact copies count as one document. A document is kept if
    it has not failed and at least a share ``min_left`` of its words is no boilerplate.

    Null texts count as empty, and a null host as one host. Repeated rows stay repeated. A line that very many documents
    share is joined with them in ``salts`` parts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = stored(df.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        *text_key(text), measures(text).alias("m"), line_sizes(text).alias("lines")), "document-measures")

    texts = measured.groupBy("host", "t1", "t2").agg(F.first("lines").alias("lines"))
    rows = stored(texts.select("host", "t1", "t2", F.inline("lines")).groupBy("host", "t1", "t2", "line")
                  .agg(F.sum("words").alias("words")), "document-lines")
    common = (rows.groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_documents)
              .select("host", "line", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    removed = (rows.withColumn("salt", F.pmod("t1", F.lit(salts)).cast("int")).join(common, ["host", "line", "salt"])
               .groupBy("host", "t1", "t2").agg(F.sum("words").alias("removed")))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.select("id", "host", "t1", "t2", "m.*").join(removed, ["host", "t1", "t2"], "left")
            .withColumn("boilerplate_words", F.coalesce("removed", F.lit(0)).cast("long"))
            .withColumn("base_failed", failed)
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.col("n_words") - F.col("boilerplate_words")
                                                             >= min_left * F.col("n_words"))).alias("kept"),
                    "boilerplate_words"))
