"""Packing tokenised documents into training sequences of one length, without padding between them.

All documents form one long row of tokens, which is cut every ``length`` tokens. Where a document lies in that row
follows from two prefix sums: each partition counts its own tokens while it writes them, and the totals of all
partitions, one number each, give every partition its global offset.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from marketlens.llm.batches import slices
from marketlens.llm.storage import stored


class WordIds(dict):
    """Maps a word without white space, in UTF-8, to its packed ids.

    For tokenizers that drop white space and case, a text's ids are those of its words in a row.
    """

    def __init__(self, definition: str, remembered: int):
        super().__init__()
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,;:!?")
        if len(word) > len(stem) and stem[-1:].isalnum():  # punctuation after a letter is always a token of its own
            packed = self[stem] + self[word[len(stem):]]
        else:
            packed = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        if len(self) < self.remembered and len(word) < 100:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """The packed ids of a UTF-8 text. Letters become lower case first, as they do in the tokenizer."""
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


@functools.lru_cache(2)
def _in_worker(definition: str, remembered: int) -> WordIds:
    return WordIds(definition, remembered)


def tokenised(df: DataFrame, id_col: str, text_col: str, definition: str, end_id: int, remembered: int) -> DataFrame:
    """Stored ids of each document, closed by ``end_id``, with the count of tokens before it in its partition."""
    shared = df.sparkSession.sparkContext.broadcast(definition)
    kind = df.schema[id_col].dataType
    schema = StructType([StructField("id", kind), StructField("ids", BinaryType()),
                         StructField("part", IntegerType()), StructField("before", LongType())])
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = _in_worker(shared.value, remembered), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            ids, starts = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                ids.append(words.encode(text or b"") + end)
                starts.append(before)
                before += len(ids[-1]) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64())], names=["id", "ids", "part", "before"])

    return stored(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, schema),
                  "tokens")


def pack(df: DataFrame, id_col: str, text_col: str, definition: str, length: int = 4096,
         end_id: int = 2, remembered: int = 600_000) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens; only the last sequence can be shorter.

    Returns ``id_col``, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every token lies in exactly one
    piece. Null and empty texts are the end token alone. Repeated rows are packed as often as they occur, and an
    empty table gives no pieces. ``definition`` is the JSON text of a tokenizer that drops white space and case.
    Each worker keeps the ids of the first ``remembered`` different words, which takes some 150 bytes a word; fewer save
    memory and cost time, and change no result.
    """
    tokens = tokenised(df, id_col, text_col, definition, end_id, remembered).withColumn("n", F.expr("length(ids) div 4"))
    totals = tokens.groupBy("part").agg(F.max(F.col("before") + F.col("n")).alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each input partition
    bases = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("before"))
    return placed.selectExpr(f"id AS `{id_col}`", "n AS doc_tokens", f"""inline(transform(
        sequence(first div {length}, (first + n - 1) div {length}), s -> named_struct(
            'start', greatest(0L, s * {length} - first),
            'length', least(n, (s + 1) * {length} - first) - greatest(0L, s * {length} - first),
            'ids', substring(ids, cast(4 * greatest(0L, s * {length} - first) + 1 AS int),
                             cast(4 * (least(n, (s + 1) * {length} - first) - greatest(0L, s * {length} - first)) AS int)),
            'sequence_id', s,
            'offset', greatest(0L, first - s * {length}))))""")


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences for training: ``sequence_id``, ``ids`` and ``starts``, where a piece begins in each."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's tokens
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.expr("aggregate(parts, X'', (ids, p) -> concat(ids, p.ids))").alias("ids"),
        F.col("parts.offset").alias("starts"))
