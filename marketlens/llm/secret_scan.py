"""Finding leaked secrets: token-like strings, sorted from look-alikes by a random forest.

Keys and passwords look much like checksums, identifiers and file names. The forest learns the difference from
findings that people have labelled, by the candidate's length, the transitions between its characters, how much of it
dictionary words cover, whether it is part of a path, and the words around it.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from marketlens.llm.batches import slices
from marketlens.llm.storage import stored

#: A run of at least 8 characters that keys are written with, as short as passwords may be. An equals sign parts a name
#: from its value, or pads the end.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{8,}+(?:={1,2}(?![A-Za-z0-9+/_=.-]))?")
#: A shorter value counts where it is assigned: after a name and an equals sign or colon.
ASSIGNED = re.compile(r"""(?<=[A-Za-z0-9_"'])[=:][ "']{0,2}([A-Za-z0-9+/_.-]{4,7}+)(?![A-Za-z0-9+/_.=-])""")
WORD = re.compile(r"[a-z]+")
NEARBY = 30
#: Words that often stand beside secrets, and beside look-alikes.
TELLING = frozenset(("token", "key", "secret", "password", "passwd", "pwd", "auth", "bearer", "credential", "api"))
HARMLESS = frozenset(("sha", "md", "commit", "checksum", "hash", "digest", "uuid", "id", "version", "revision", "etag", "file"))
#: Common parts of names in code, configuration and addresses.
DICTIONARY = ("about", "account", "admin", "api", "app", "article", "asset", "build", "cache", "client", "code", "com",
              "config", "content", "data", "date", "default", "demo", "dev", "doc", "download", "example", "file", "font",
              "home", "html", "http", "https", "image", "index", "info", "item", "java", "lib", "link", "list", "local",
              "login", "mail", "main", "media", "name", "net", "new", "news", "node", "org", "page", "php", "post", "prod",
              "public", "sample", "script", "server", "service", "site", "source", "static", "style", "test", "the",
              "user", "version", "video", "view", "web", "www")
WORDS = re.compile("|".join(sorted(DICTIONARY, key=len, reverse=True)))
CLASSES = "lud."
CLASS_OF = str.maketrans({c: "l" for c in "abcdefghijklmnopqrstuvwxyz"} | {c: "u" for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
                         | {c: "d" for c in "0123456789"} | {c: "." for c in "+/_=.-"})
PAIRS = ["".join(p) for p in product(CLASSES, repeat=2)]


def shape(value: str) -> tuple[float, ...]:
    """What the forest knows of a candidate by itself."""
    classes = value.translate(CLASS_OF)
    steps = [a + b for a, b in zip(classes, classes[1:])]
    covered = sum(len(w) for w in WORDS.findall(value.lower()))
    return (float(min(len(value), 200)), len(set(value)) / min(len(value), 64), covered / len(value),
            float(value.count("/")), float("." in value), *(steps.count(p) / max(1, len(steps)) for p in PAIRS))


#: Most candidates are words, which come again and again.
_word_shape = functools.lru_cache(50_000)(shape)


def features(text: str, start: int, end: int) -> list[float]:
    """What the forest knows of a candidate and the text around it."""
    before = WORD.findall(text[max(0, start - NEARBY):start].lower())[-3:]
    after = WORD.findall(text[end:end + NEARBY].lower())[:2]
    return [
        *(_word_shape if end - start < 32 else shape)(text[start:end]), float(text[start - 1:start] in ('"', "'")),
        float(text[max(0, start - 4):start].rstrip(" \"'")[-1:] in ("=", ":")),
        float(not TELLING.isdisjoint(before)), float(not HARMLESS.isdisjoint(before)), float(not TELLING.isdisjoint(after))]


def places(text: str) -> list[tuple[int, int]]:
    """Start and end of each candidate: token-like strings, and shorter values that are assigned to a name."""
    return sorted([m.span() for m in TOKEN.finditer(text)] + [m.span(1) for m in ASSIGNED.finditer(text)])


def candidates(text: Column) -> Column:
    """Array of ``start``, ``end`` (in characters, end exclusive) and ``features`` of each token-like string."""

    @F.arrow_udf(ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType()),
                                       StructField("features", ArrayType(DoubleType()))])))
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("features", pa.list_(pa.float64()))]))
        for batch in slices(batches):
            yield pa.array([[{"start": start, "end": end, "features": features(text, start, end)} for start, end in places(text)]
                            for text in (t or "" for t in batch.to_pylist())], kind)

    return each(text)


def train(findings: DataFrame, text_col: str, label_col: str, trees: int = 40, seed: int = 3,
          found_col: str | None = None) -> RandomForestClassificationModel | None:
    """A random forest fitted to labelled findings.

    Each row is a snippet of text and whether the token-like strings in it are secrets (1) or not (0). If ``found_col``
    is given and not null, only the string equal to it can be a secret, and the others are none. Snippets with a null
    label or without such a string are left out. Without any secret among the findings there is no forest, but None.
    """
    found = F.lit(None).cast("string") if found_col is None else F.col(found_col)
    each = findings.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).alias("label"), F.col(text_col).alias("text"), found.alias("found"), F.explode(candidates(F.col(text_col))).alias("c"))
    other = F.substring("text", F.col("c.start") + 1, F.col("c.end") - F.col("c.start")) != F.col("found")
    rows = each.select(F.when(other, 0).otherwise(F.col("label")).cast("double").alias("label"), "c")
    rows = stored(rows.select("label", "c.features"), "labelled-findings")
    if not rows.where("label = 1").take(1):
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed).fit(
        rows.select("label", array_to_vector("features").alias("features")))


def find(df: DataFrame, id_col: str, text_col: str, model: RandomForestClassificationModel | None,
         min_score: float = 0.5) -> DataFrame:
    """``id_col``, ``n_candidates`` and ``secrets`` (start, end, score) of each row of ``df``.

    Null and empty texts have none, and without a ``model`` nothing is a secret. Repeated rows stay repeated.
    """
    found = stored(df.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                             candidates(F.col(text_col)).alias("found"))
                   .withColumn("n_candidates", F.size("found").cast("long")), "secret-candidates")
    rows = found.select("row", "id", "n_candidates")
    none = F.array().cast("array<struct<start:int,end:int,score:double>>")
    if model is None:
        return rows.select(F.col("id").alias(id_col), "n_candidates", none.alias("secrets"))
    each = found.select("row", F.explode("found").alias("c")).select("row", "c.start", "c.end", array_to_vector("c.features").alias("features"))
    score = vector_to_array("probability")[1]
    secret = F.struct("start", "end", score.alias("score"))
    scored = (model.transform(each).where(score >= min_score).groupBy("row")
              .agg(F.sort_array(F.collect_list(secret)).alias("secrets")))  # those of one text
    return rows.join(scored, "row", "left").select(F.col("id").alias(id_col), "n_candidates",
                                                   F.coalesce("secrets", none).alias("secrets"))
