"""Byte-pair encoding by dynamic programming over prefixes, and its inverse.

Plain byte-pair encoding repeats merges over a word. The same ids follow from one pass: every prefix of a word has
exactly one possible last token, the one that ends there and is compatible with the last token of the prefix
before it. An automaton over the vocabulary lists all tokens that end at a position; a test on the two tokens'
merge histories tells whether encoding would ever merge across their border. The ids are read off backwards.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from tokenizers import pre_tokenizers

from marketlens.llm.batches import slices

NEVER = 1 << 40
#: Entries that a worker remembers, each of words, spaced pieces and token pairs. Frequent ones come early and stay.
REMEMBERED = 250_000
#: A single space between words: the tokenizer always starts a new word there.
BETWEEN_WORDS = re.compile(r" (?=\S)(?<=\S )")
#: The split pattern of byte-level vocabularies. Characters from FIRST_NEWER on may be of another class in another
#: version of Unicode, so texts with those are split by the tokenizer's own splitter, which takes longer.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
FIRST_NEWER = "\u0558"


def byte_alphabet() -> dict[str, int]:
    """Character to byte as byte-level vocabularies write them: printable bytes as themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixEncoder(dict):
    """Maps a word, in the vocabulary's byte alphabet, to its ids packed as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: array("I", [t["id"]]).tobytes() for t in spec["added_tokens"]}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b = vocab[left], vocab[right]
            self.merges[a, b] = rank
            self.parts[vocab[left + right]] = (a, b, rank)
        self.split_any = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.alphabet = {b: c for c, b in byte_alphabet().items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i not in self.parts or self._crossing(*self.parts[i][:2]) == self.parts[i][:2]:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token while it is being merged, smallest first, each with the rank that ends it."""
        edge, until = [], NEVER
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge[::-1]
            until = self.parts[token][2]
            token = self.parts[token][side]

    def _crossing(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border of two neighbouring tokens, or None if they stay apart."""
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            rank = self.merges.get((a, b), NEVER)
            if rank < a_until and rank <= b_until and rank < NEVER:  # of equal merges the leftmost comes first
                return a, b
            if a_until == b_until == NEVER:
                return None
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def _compatible(self, left: int, right: int) -> bool:
        fits = self._crossing(left, right) is None
        if len(self.pairs) < REMEMBERED:
            self.pairs[left, right] = fits
        return fits

    def __missing__(self, word: str) -> bytes:
        last = [-1] * (len(word) + 1)
        length = [0] * (len(word) + 1)
        known = self.pairs.get
        for end, (token, size) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                if end > size:
                    before = last[end - size]
                    fits = known((before, token))
                    if not (self._compatible(before, token) if fits is None else fits):
                        continue
                last[end], length[end] = token, size
        ids, at = array("I"), len(word)
        while at:
            ids.append(last[at])
            at -= length[at]
        ids.reverse()
        packed = ids.tobytes()
        if len(self) < REMEMBERED and len(word) < 100:
            self[word] = packed
        return packed

    def _piece(self, piece: str) -> bytes:
        if max(piece, default="") < FIRST_NEWER:
            words = ["".join(map(self.alphabet.__getitem__, w.encode())) for w in WORDS.findall(piece)]
        else:
            words = [word for word, _ in self.split_any(piece)]
        packed = b"".join(map(self.__getitem__, words))
        if len(self.pieces) < REMEMBERED and len(piece) < 100:
            self.pieces[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The packed ids of a text. A special token's text is that token."""
        for content, packed in self.special.items():
            if content in text:
                return packed.join(map(self.encode, text.split(content)))
        first, *rest = BETWEEN_WORDS.split(text)
        known, piece = self.pieces.get, self._piece
        return piece(first) + b"".join([known(p) or piece(p) for p in map(" ".__add__, rest)])


class Decoder:
    """Maps packed ids back to text; bytes that are no UTF-8 become replacement characters."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = byte_alphabet()
        self.bytes = {i: bytes(to_byte[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        self.bytes |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(2)
def _in_worker(kind: type, definition: str) -> PrefixEncoder | Decoder:
    """Built once in each worker process."""
    return kind(definition)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer definition's text; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encode(spark: SparkSession, text: Column, definition: str) -> Column:
    """Binary column of token ids (little-endian unsigned 32-bit); a null or empty text has none.

    ``definition`` is the JSON text of a byte-level tokenizer; it is sent to the executors, which need no files.
    """
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(BinaryType())
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _in_worker(PrefixEncoder, shared.value)
        for batch in slices(batches):
            yield pa.array([encoder.encode(t or "") for t in batch.to_pylist()], pa.binary())

    return each(text)


def decode(spark: SparkSession, ids: Column, definition: str) -> Column:
    """String column of the texts that packed ids stand for; null ids give an empty text."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf(StringType())
    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _in_worker(Decoder, shared.value)
        for batch in slices(batches):
            yield pa.array([decoder.decode(p or b"") for p in batch.to_pylist()], pa.string())

    return each(ids)
