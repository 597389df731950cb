"""Near-duplicate documents by SimHash fingerprints, found with covering locality-sensitive hashing.

A fingerprint sums the hashes of a text's word shingles bit by bit. Texts that differ in few words differ in few
bits. To find all fingerprints within ``max_bits`` of each other, every bit position gets a code of
``max_bits + 1`` bits, and every non-zero code word selects one mask: the positions whose code has odd overlap
with it. Any ``max_bits`` positions leave at least one mask that avoids them all, so two fingerprints within the
radius agree on some masked key: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from marketlens.llm.batches import slices
from marketlens.llm.graph import components
from marketlens.llm.storage import stored

#: Buckets with up to so many fingerprints compare them directly; larger ones meet at one-bit neighbours.
DIRECT = 16
#: Shingles whose bits are summed at once, which bounds the memory of a very long text.
BLOCK = 1 << 16


def text_fingerprint(text: bytes | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit fingerprint of a UTF-8 text as a signed integer; zero for a text without words."""
    words = (text or b"").lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), seed) for r in runs), dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, words_per_shingle: int = 3, seed: int = 42) -> Column:
    """Column of 64-bit fingerprints (long). Null and blank texts have fingerprint zero."""

    @F.arrow_udf(LongType())
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(batches):
            yield pa.array([text_fingerprint(t, words_per_shingle, seed) for t in batch.cast(pa.binary()).to_pylist()],
                           pa.int64())

    return each(text)


def covering_masks(max_bits: int) -> list[int]:
    """Bit masks such that any ``max_bits`` of 64 positions are all unselected by at least one of them."""
    codes = [1 + i % (2 ** (max_bits + 1) - 1) for i in range(64)]
    masks = []
    for word in range(1, 2 ** (max_bits + 1)):
        mask = sum(1 << i for i, code in enumerate(codes) if (code & word).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of column ``fp`` within ``max_bits`` of each other.

    Every link is a true one. Buckets of up to ``DIRECT`` fingerprints give all their pairs. In a larger bucket
    fingerprints meet at the values that lie half the radius from them, which connects the same ones without
    comparing all pairs.
    """
    tables = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(covering_masks(max_bits))))
    rows = prints.select("fp", F.inline(tables))
    shared = rows.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared, ["mask", "key"]).checkpoint()

    few = rows.where(F.col("n") <= DIRECT)
    pairs = (few.select("mask", "key", F.col("fp").alias("a"))
             .join(few.select("mask", "key", F.col("fp").alias("b")), ["mask", "key"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))

    many = rows.where(F.col("n") > DIRECT).select("fp").distinct()
    if max_bits % 2:  # an odd radius has no midpoint: one side moves a bit further
        raise ValueError("max_bits must be even")
    near = F.array(F.col("fp"))
    for _ in range(max_bits // 2):
        near = F.array_distinct(F.flatten(F.transform(near, lambda v: F.concat(
            F.array(v), *(F.array(v.bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63)))) for i in range(64))))))
    spread = many.select("fp", F.explode(near).alias("at"))
    centres = spread.groupBy("at").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = spread.join(centres, "at").where("fp > a").select("a", F.col("fp").alias("b"))
    return pairs.unionByName(met).distinct()


def near_duplicates(df: DataFrame, id_col: str, text_col: str, words_per_shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per document: ``id_col``, ``fp`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits`` differing bits; documents
    with equal fingerprints are linked. Null and blank texts share fingerprint zero. Rows with a null id take
    part and get their group's smallest id, null if it has none. Repeated rows stay repeated; other columns of
    ``df`` are not looked at.
    """
    prints = stored(df.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), words_per_shingle).alias("fp")),
                    "fingerprints")
    classes = prints.groupBy("fp").agg(F.min("id").alias("first"))
    roots = components(links(classes.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    placed = classes.join(roots, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
