"""From raw documents to packed training sequences, in five stages over stored tables.

Each stage is a function of a session, the documents that the stage before it kept, and the folder of the tables. All
but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, line_crf, lines, packing, personal_data, simhash
from marketlens.llm.expressions import text_key
from marketlens.llm.queries import quality_model
from marketlens.llm.storage import stored
from marketlens.sources.tables import read_table


def _with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """``docs`` with another text, and its length where the table has one."""
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in columns else {})
    return docs.select(*(changed[c].alias(c) if c in changed else F.col(c) for c in columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose lines read as prose more likely than not."""
    model = quality_model(docs, read_table(spark, root, "labels"))
    return docs.where(line_crf.quality(F.col("text"), model) >= 0.5)


def drop_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that ten or more of them have."""
    kept = lines.drop_common_lines(docs, "text", 10)
    return _with_text(kept, F.col("text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once if its row is repeated.

    Of the documents without an id in a group, one is kept as well. Different texts with the same id are different
    documents.
    """
    key = ["unnamed", "name", "t1", "t2"]
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keyed = docs.select("*", F.col("doc_id").isNull().alias("unnamed"), name.alias("name"), *text_key(F.coalesce("text", F.lit(""))))
    rows = keyed.select(F.struct("unnamed", "doc_id", "name", "t1", "t2").alias("row"), "text")
    groups = simhash.near_duplicates(rows, "row", "text", 3, 2)
    first = groups.groupBy("component_id", "row.unnamed").agg(F.min("row").alias("row")).select(*(f"row.{k}" for k in key))
    kept = keyed.join(first, key, "left_semi").dropDuplicates(key)  # both by the same key: texts move once
    return kept.select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _with_text(personal_data.mask_all(docs, "text"), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents, with their token ids, in training sequences of 4096 tokens.

    Few words are remembered, since the executors still hold memory of the stages before.
    """
    return packing.pack(docs, "doc_id", "text", bpe.tokenizer_file("word_bpe_49k.json"), remembered=100_000)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the table ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
