"""The operators applied to whole stored tables. Each function takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (bpe, lattice, line_crf, lines, merge_rounds, packing, personal_data, phrases, quality_rules, simhash,
                            url_filter)
from marketlens.llm.storage import stored
from marketlens.sources.tables import read_table

#: Allowed and blocked parts of the web, as host and path.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/")]
#: Names that unwanted hosts give themselves; a URL may end with its host.
SUSPICIOUS_URLS = [f"*{name}*{path}" for name in ("casino", "free-bets", "pills", "spam", "ads-track", "adult") for path in ("", "/**")]


def host_boilerplate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rule failures and a verdict for each document, boilerplate of its source set aside."""
    return quality_rules.judge(read_table(spark, root, "documents"), "doc_id", "text", "source")


def prefix_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of each document's token ids, and of the text that they decode to."""
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    ids = read_table(spark, root, "documents").select("doc_id", bpe.encode(spark, F.col("text"), definition).alias("ids"))
    return ids.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(spark, F.col("ids"), definition), 256).alias("decoded_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more; the smallest id of each component is kept."""
    found = lattice.near_duplicates(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of each page's URL."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return pages.select("page_id", url_filter.judge(F.col("url"), URL_RULES, SUSPICIOUS_URLS).alias("v")).select("page_id", "v.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, root, "documents"), "doc_id", "text", bpe.tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document, by three-word shingles and two bits."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), "doc_id", "text", 3, 2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def uncommon_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents have."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    kept = lines.drop_common_lines(documents, "text", 10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def listed(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find(read_table(spark, root, "documents"), "doc_id", "text")
    certain = F.filter("spans", lambda s: s["certain"])
    kinds = F.transform(certain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def held_out() -> Column:
    """Whether a document is kept from training, by its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def quality_model(documents: DataFrame, labels: DataFrame, max_labels: int = 9000) -> line_crf.LineField:
    """The line model fitted to labelled documents that are not held out.

    At most ``max_labels`` labels are drawn, more than the texts that training uses since many can be copies. So few
    are sent to the documents, whose texts then need no shuffle.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    labelled = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return line_crf.train(stored(labelled, "labelled-documents"), "text", "quality")


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document by its lines, learned from two thirds of the labelled ones."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality_model(documents, read_table(spark, root, "labels"))
    return (documents.select("doc_id", held_out().alias("held_out"), line_crf.quality(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def round_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Length and digests of each document's ids in the vocabulary for many languages, and of the bytes they decode to."""
    definition = bpe.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, root, "documents").select("doc_id", merge_rounds.encode(spark, F.col("text"), definition).alias("ids"))
    return ids.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(merge_rounds.decode(spark, F.col("ids"), definition), 256).alias("decoded_sha256"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(read_table(spark, root, "documents"), "lang", "text")
